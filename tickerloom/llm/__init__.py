"""Text corpus preparation for language-model training: scoring, deduplication, mixing, encoding.

Operators take a DataFrame with the columns they specify, usually ``doc_id`` and ``text``. All
operators treat null text as empty and invalid UTF-8 bytes as U+FFFD, read texts without
truncation, and return an empty result for empty input.
"""

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
