"""Column functions: number text, times, export names and CSV lines.

Every function here builds a Spark ``Column`` from built-in expressions, so the
work stays in the JVM and inside whole-stage code generation where Spark allows.
"""
