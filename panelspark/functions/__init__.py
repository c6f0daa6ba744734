"""Building blocks for Spark SQL expressions.

Expressions are composed as SQL strings. Catalyst gets the same expression tree either way, but each ``Column``
operator costs several Py4J calls, which adds seconds to building a plan as wide as the feature matrix.
"""
