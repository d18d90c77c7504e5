"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reporting
operators return the id and their result columns; ``drop_...`` operators preserve the input schema.
In both cases, extra input columns cannot cause name collisions.
"""
