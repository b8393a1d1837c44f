"""Jobs and queries over the fare tables, each taking (spark, base_dir).

``base_dir`` is the folder holding the stored tables (``fare_quotes``,
``fare_messages``, ``fare_csv_lines`` as Parquet). Jobs that write output put
it under a fresh folder in the session's checkpoint folder unless given one.
"""
