"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and the
registered query that runs it over the tables of a folder. All operators share these rules:

* they read the columns they name and ignore or pass on any others;
* a NULL text counts as an empty one;
* repeated rows are kept as rows of their own unless the operator's docstring says otherwise;
* an empty table gives an empty result with the same columns.
"""
