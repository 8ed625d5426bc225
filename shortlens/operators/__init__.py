"""DataFrame transformations.

Most are lazy and only build a query plan. Those that reuse an intermediate result materialize it in scratch storage
first, so they trigger Spark jobs when called. None modifies a warehouse.
"""
