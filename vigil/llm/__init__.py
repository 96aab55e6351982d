"""Training-data operators: dedup, filtering, scanning, mixing, sharding and encoding of text corpora.

Every operator takes a DataFrame of documents and returns a DataFrame. Text is
always read whole. Columns that an operator adds replace columns of the same
name; all other columns pass through unless the docstring says otherwise.
"""
