"""Column expressions for slash-separated paths, either relative paths or full storage URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROOT_PATTERN = "^([a-z][a-z0-9+.-]*:(//[^/]*)?)?/"


def extract_upload(path: str) -> Column:
    """Return the first segment of an ``UPLOAD/FOLDER/...`` path."""
    return F.substring_index(path, "/", 1)


def extract_folder(path: str) -> Column:
    """Return the first two segments of an ``UPLOAD/FOLDER/...`` path."""
    return F.substring_index(path, "/", 2)


def extract_parent_path(path: Column | str) -> Column:
    """Return the path without its last segment."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def extract_file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def resolve_sibling_path(file_path: str, name: str) -> Column:
    """Resolve ``name`` against the directory of ``file_path``, normalising ``.`` and ``..``.

    A name with a leading slash resolves from the root of the same file system. A relative path
    that traverses above its first segment keeps the leading ``..``, so it matches no file.
    """
    is_absolute = f"startswith({name}, '/')"
    file_root = f"nullif(regexp_extract({file_path}, '{_ROOT_PATTERN}', 0), '')"
    root = f"coalesce({file_root}, if({is_absolute}, '/', ''))"
    directory = f"if({is_absolute}, '', regexp_replace({file_path}, r'{_ROOT_PATTERN}|[^/]*\\z', ''))"
    resolved_path = f"""aggregate(
        split({directory} || {name}, '/'),
        CAST(array() AS array<string>),
        (kept, segment) -> CASE
            WHEN segment IN ('', '.') THEN kept
            WHEN segment != '..' THEN array_append(kept, segment)
            WHEN try_element_at(kept, -1) != '..' THEN slice(kept, 1, size(kept) - 1)
            WHEN {root} != '' THEN kept
            ELSE array_append(kept, segment)
        END,
        kept -> coalesce(nullif({root} || array_join(kept, '/'), ''), '.')
    )"""
    # Fast path: most names are bare file names and need no per-segment normalisation.
    is_bare_name = f"NOT contains({name}, '/') AND {name} NOT IN ('', '.', '..')"
    sibling_path = f"regexp_extract({file_path}, '(?s)^.*/', 0) || {name}"
    return F.expr(f"if({is_bare_name}, {sibling_path}, {resolved_path})")
