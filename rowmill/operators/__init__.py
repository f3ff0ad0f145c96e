"""DataFrame transformations that generate, validate, repair and profile synthetic rows.

Operators never modify tables. Some trigger Spark jobs eagerly, to estimate data volume or to
materialize an intermediate result in scratch space.
"""
