"""Preparation of text corpora for language-model training.

Every module is one operator over a table of documents: a general function
on a DataFrame, and a thin ``run_<name>(spark, tables_dir)`` that applies it
to the stored tables. Texts are compared as UTF-8 bytes; words are runs of
characters other than space, tab, newline, vertical tab, form feed and
carriage return. A null text counts as an empty one.

The code of this package travels with the tasks, so executors need numpy,
pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
