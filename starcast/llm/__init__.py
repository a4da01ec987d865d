"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so extra columns never cause name
collisions. `starcast.llm.queries` applies the operators to a folder of Parquet tables. The rest of the library
does not depend on this package.
"""
