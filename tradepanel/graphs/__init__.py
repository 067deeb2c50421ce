"""Algorithms on undirected graphs, implemented as joins and aggregations over an edge table.

Edge tables have one (``src``, ``dst``) row per edge, and node tables have a ``node`` column.
``scope`` lists the grouping columns, such as the year, that identify independent graphs; all graphs
are processed together. Iterative algorithms checkpoint their state to the shared scratch directory,
so losing an executor only recomputes one step.
"""
