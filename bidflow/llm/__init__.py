"""Preparing text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions; ``jobs``
applies them to a folder of tables.  Text columns may hold nulls, which count
as empty text, and every operator works on whole texts.
"""
