"""Operators for preparing text corpora: tokens, near-duplicates, quality and chat data.

Every operator takes DataFrames with plain columns and reads only the columns
it names, so extra columns never clash. Intermediate tables go to the session's
checkpoint folder, which all executors share.
"""
