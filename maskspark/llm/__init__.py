"""Operations that prepare training text for language models.

Each module holds one operator with a general interface (DataFrames and
columns in, DataFrames or columns out); ``jobs`` applies them to whole tables.
"""
