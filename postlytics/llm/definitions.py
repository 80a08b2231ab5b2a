"""DuckDB reference queries over the input tables, for the :mod:`.jobs` results expressible in SQL."""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"

NEAR_DUPLICATE_DOCUMENTS = (_SQL_FOLDER / "near_duplicate_documents.sql").read_text(
    encoding="utf-8"
)

# Covers only the leading columns of the license job, which do not depend on its templates.
LICENSE_MENTIONS = (_SQL_FOLDER / "license_mentions.sql").read_text(encoding="utf-8")
