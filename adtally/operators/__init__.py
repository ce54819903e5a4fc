"""DataFrame-to-DataFrame transformations.

Operators do not read or write tables. Most are lazy; those that detect hot keys or reuse an
intermediate result trigger Spark jobs when called and materialize such results in scratch storage.
"""
