"""campuslake: a Spark-native warehouse for an online learning platform.

Raw JSON log lines land in line tables (members, quizzes, course sales).
The package turns them into typed detail tables (``sources``), builds wide
tables, dimensions and a versioned spending history (``plans``), produces the
daily reports, and runs the same logic incrementally on landing data
(``streaming``).  Column expressions live in ``functions`` and the reusable,
domain-free building blocks (salted and bucketed joins, slowly changing
history, ranked top-k, conditional rates, sketches) in ``operators``.
"""

__all__ = ["__version__"]

__version__ = "0.3.0"
