"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, root)``: ``root`` is a folder holding the tables as
``<table>.parquet`` (``passages``, ``cameras``, ``passage_lines``,
``passage_feed``). Jobs return a lazy DataFrame with the standard parameters of
their analysis; ``gantry.plans.reports`` writes the text reports.
"""
