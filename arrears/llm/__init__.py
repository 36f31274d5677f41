"""Operators that turn a text corpus into training data. No other package depends on them.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a folder
using the settings in ``recipe``. Documents have ``doc_id`` (bigint) and ``text`` columns. Operators
read other columns only when explicitly specified, so extra columns cannot cause name collisions.
"""
