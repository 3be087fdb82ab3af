"""Column expressions. Everything here runs in the JVM.

Large expressions are built as SQL strings and parsed once, which is much faster than one JVM call per
operator. Those functions also take their inputs as SQL strings, usually a column name.
"""
