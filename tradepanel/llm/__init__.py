"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns. Operators that
return one row per document preserve the other columns, overwriting any named like an output column.
"""

from tradepanel.session import register_pickle_by_value

register_pickle_by_value(__name__)
