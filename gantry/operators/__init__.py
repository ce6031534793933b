"""The analyses, as ``DataFrame -> DataFrame`` functions over passages.

Every operator takes the passage DataFrame ``p`` (the eight passage columns)
and returns a lazy DataFrame; nothing is collected to the driver.
"""
