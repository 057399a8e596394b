"""Text corpus preparation for language-model training.

Each operator is a module that exposes a DataFrame transformation, and ``queries`` applies them to the tables in a
data directory. The rest of the library does not depend on this package.
"""
