"""Pure-Python reference implementations of the queries, independent of the library and its SQL.

Each public function is named after a query, takes a :class:`tests.brute_force.Corpus`, and returns the expected rows.
"""
