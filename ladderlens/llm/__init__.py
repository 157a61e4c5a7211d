"""Text corpus preparation for language model training: filtering, deduplication, scanning, search and packing.

The text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
they preserve all input rows and columns, and their output columns overwrite existing columns of the same name.
"""

from ladderlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
