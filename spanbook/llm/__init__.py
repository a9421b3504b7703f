"""Operators that prepare text corpora for training language models.

Nothing else in spanbook depends on this package. Unless documented otherwise, operators treat null
text as empty, ignore extra columns, and return an empty result with the usual schema for empty
input.
"""

from spanbook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
