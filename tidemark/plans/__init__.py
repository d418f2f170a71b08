"""Jobs over the stored tables: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding one Parquet file per table.  Jobs that
persist results write into a fresh run folder under the session's shared
checkpoint folder and return what they wrote.
"""
