"""Live signals over the passage feed with Structured Streaming.

Sources decode broker records (or landed feed files) into passage columns plus
``record_time``; the signals are watermarked, stateful aggregations emitted in
append mode, once per window when it closes; sinks keep a checkpoint so a
restart neither loses window state nor repeats output.
"""
