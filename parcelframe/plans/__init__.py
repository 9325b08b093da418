"""End-to-end jobs over a folder of sale-record tables.

Each job takes ``(spark, folder)`` — the folder holding ``house_records``,
``csv_drop_lines``, ``homes_to_price`` and ``neighborhoods`` as Parquet — and
returns a DataFrame.  Jobs that write tables put them in a fresh folder under
the session's shared checkpoint folder and return what they stored.
"""
