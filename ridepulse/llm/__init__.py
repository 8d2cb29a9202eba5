"""Preparing text corpora for model training: filtering, de-duplication, search, archives and packing.

Each module holds one operation as a function on DataFrames, and beside it the
job that applies it to a table folder. Nothing else in the library imports
this package.
"""

from ..session import ship_with_functions

ship_with_functions(__name__)
