"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite existing
columns of the same name and pass all others through. Each operator documents how it handles
nulls, empty strings and duplicate rows; empty input always produces empty output.

Nothing else in the library depends on this package.
"""

from pricetrail.session import register_module_by_value

register_module_by_value(__name__)
