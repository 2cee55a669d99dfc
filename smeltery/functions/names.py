"""Quoting for column names that come from data or from a caller and may contain special characters."""


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
