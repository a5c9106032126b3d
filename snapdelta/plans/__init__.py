"""Query plans: each function takes (spark, root) and returns one result DataFrame.

``root`` is the folder holding the landed tables, one ``<name>.parquet`` each.
Parameters default to the reporting setup the jobs were written for and can
be overridden by keyword.
"""
