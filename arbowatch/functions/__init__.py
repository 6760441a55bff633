"""Column expressions used by the analyses; all run inside the JVM.

Each builder returns Spark SQL expression text over column names or other
expressions, so a derived column costs one call into the JVM however many
functions it nests; wrap the text in ``pyspark.sql.functions.expr`` (or pass
it to ``selectExpr``) to get a Column.
"""


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python value as a Spark SQL literal (strings use unicode escapes)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return repr(value)
    if isinstance(value, float):
        return repr(value) + "D"
    out = []
    for ch in str(value):
        if ch in "'\\" or ord(ch) < 32:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"
