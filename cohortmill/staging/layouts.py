"""File layouts that parse the lines of a data file into staging table rows.

A layout processes headers once per file and transforms lines without adding a shuffle.
Staging tables have dozens of columns, so projections are written as SQL strings, which are much
cheaper to build than the equivalent Column expression trees.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import to_sql_literals
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import packed_sort_key, row_index_in_partition
from cohortmill.sources.lines import NUM_OPENING_LINES, data_rows
from cohortmill.staging.descriptor_ids import descriptor_number
from cohortmill.staging.tables import StagingTable

# Missing-value markers used in study files.
NA = "NA"
NOT_AVAILABLE = "[Not Available]"

# ID columns of clinical files and gene matrices. The first of each is required.
CLINICAL_IDS = ("PATIENT_ID", "SAMPLE_ID")
GENE_IDS = ("Hugo_Symbol", "Entrez_Gene_Id")


class Layout(ABC):
    """Base class for file layouts. Subclass it to stage a custom file format."""

    name: str
    reads_lines: ClassVar[bool] = True

    def fault_sql(self) -> str:
        """Return SQL that validates ``header`` and ``opening``, yielding an error or null."""
        return "string(NULL)"

    @abstractmethod
    def read_text(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return the table's columns as strings, optionally with the ``other`` map.

        ``keep_cols`` names the columns to pass through from ``lines`` and ``files``.
        """

    def read(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return typed rows. Invalid numbers become null and are counted in ``bad_numbers``."""
        return _cast_columns(
            self.read_text(lines, files, table, keep_cols), table, keep_cols
        )

    def read_sorted(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return typed rows, sorted within each partition by the table's sort keys.

        ``keep_cols`` must include ``stage_meta_id``.
        """
        return self.read(lines, files, table, keep_cols).sortWithinPartitions(
            *table.order
        )

    def bad_ids(
        self, lines: DataFrame, files: Lookup, table: StagingTable
    ) -> DataFrame | None:
        """Return ``stage_meta_id, bad_numbers`` for line-level IDs, or None if not applicable."""
        return None


def _is_bad_number(raw_expr: str, parsed_expr: str) -> str:
    return f"if({raw_expr} NOT IN ('', '{NA}') AND {parsed_expr} IS NULL, 1, 0)"


def _cast_columns(
    raw_df: DataFrame,
    table: StagingTable,
    keep_cols: Sequence[str],
    unparsed: slice = slice(None),
) -> DataFrame:
    numeric_types = {
        field.name: field.number for field in table.fields[unparsed] if field.number
    }
    parsed_df = raw_df.selectExpr(
        "*",
        *(
            f"{dtype.parse_sql(f'`{name}`')} AS `_{name}`"
            for name, dtype in numeric_types.items()
        ),
    )
    invalid_flags = [
        _is_bad_number(f"`{name}`", f"`_{name}`") for name in numeric_types
    ]
    columns = [
        f"`_{name}` AS `{name}`" if name in numeric_types else f"`{name}`"
        for name in table.columns
    ]
    if table.keeps_other:
        has_other = "other" in raw_df.columns
        columns.append(
            "other" if has_other else "CAST(map() AS map<string,string>) AS other"
        )
    return parsed_df.selectExpr(
        *keep_cols, *columns, f"{' + '.join(invalid_flags) or 0} AS bad_numbers"
    )


def _text_or_null(expr: str, *null_values: str) -> str:
    return (
        f"CASE WHEN {expr} NOT IN ({to_sql_literals('', *null_values)}) THEN {expr} END"
    )


def _alias_cells(
    cell_exprs: Sequence[str], table: StagingTable, *null_values: str
) -> list[str]:
    pairs = zip(cell_exprs, table.columns, strict=True)
    return [f"{_text_or_null(expr, *null_values)} AS `{name}`" for expr, name in pairs]


@dataclass(frozen=True)
class HeaderlessLayout(Layout):
    """A headerless file with one row per line. Cells map to table columns by position."""

    name: str = "headerless"

    def read_text(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        cell_exprs = [f"get(cells, {i})" for i in range(len(table.fields))]
        return data_rows(lines, files, has_header=False).selectExpr(
            *keep_cols, *_alias_cells(cell_exprs, table)
        )


@dataclass(frozen=True)
class RecordLayout(Layout):
    """A file with one row per line. Cells map to table columns by normalised header name.

    Header names are lowercased, with ``.`` replaced by ``_``. ``renames`` is applied first, by
    exact match, to disambiguate names that differ only in case.
    """

    name: str = "record"
    renames: tuple[tuple[str, str], ...] = ()

    def names_sql(self) -> str:
        """Return SQL that normalises the column names in ``header``."""
        name_expr = "cell"
        for old, new in self.renames:
            name_expr = f"if(cell = {to_sql_literals(old)}, {to_sql_literals(new)}, {name_expr})"
        return f"transform(header, cell -> replace(lower({name_expr}), '.', '_'))"

    def fault_sql(self) -> str:
        has_duplicates = f"size(array_distinct({self.names_sql()})) < size(header)"
        return f"CASE WHEN {has_duplicates} THEN 'two columns have the same name' END"

    def read_text(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        source_names = to_sql_literals(*(field.source for field in table.fields))
        header_lookup = files.narrow(
            lambda df: df.selectExpr("*", f"{self.names_sql()} AS names").selectExpr(
                "* EXCEPT (header, opening, names)",
                f"transform(array({source_names}), n -> int(array_position(names, n)) - 1) AS places",
                f"""sort_array(filter(
                    transform(names, (name, place) -> named_struct('name', name, 'place', place)),
                    extra -> extra.name NOT IN ({source_names})
                )) AS extras""",
            )
        )
        cell_exprs = [f"get(cells, places[{i}])" for i in range(len(table.fields))]
        columns = _alias_cells(cell_exprs, table, NA)
        if table.keeps_other:
            populated_extras = (
                f"filter(extras, e -> get(cells, e.place) NOT IN ('', '{NA}'))"
            )
            entries = (
                f"transform({populated_extras}, e -> struct(e.name, cells[e.place]))"
            )
            columns.append(f"map_from_entries({entries}) AS other")
        return data_rows(lines, header_lookup).selectExpr(*keep_cols, *columns)


@dataclass(frozen=True)
class MatrixLayout(Layout):
    """A wide-format file that is unpivoted into one row per non-ID cell.

    ``ids`` names the ID columns; if empty, the first column is the ID. Cells matching a value in
    ``missing`` are dropped. Cells absent from a short row are also dropped unless ``pads`` is set.
    The table's columns must be, in order: the IDs it retains, the header name and the cell value.
    """

    name: str
    ids: tuple[str, ...] = ()
    missing: tuple[str, ...] = ()
    pads: bool = False

    def fault_sql(self) -> str:
        if not self.ids:
            return super().fault_sql()
        is_id_missing = f"NOT array_contains(header, {to_sql_literals(self.ids[0])})"
        return f"CASE WHEN {is_id_missing} THEN {to_sql_literals(f'the header lacks {self.ids[0]}')} END"

    def observations(
        self, lines: DataFrame, files: Lookup, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return the matrix in long format.

        Columns: ``keep_cols``, ``id_0, id_1, ...``, ``column_no``, ``column_name``, ``cell_text``.
        """
        return self._melt(self._rows(lines, files), keep_cols)

    def read_text(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        id_cols = self._id_columns[: len(table.fields) - 2]
        columns = _alias_cells([*id_cols, "column_name", "cell_text"], table)
        return self.observations(lines, files, keep_cols).selectExpr(
            *keep_cols, *columns
        )

    def read(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        wide_df = self._with_typed_ids(self._rows(lines, files), table)
        return self._as_table(self._melt(wide_df, keep_cols), table, keep_cols)

    def bad_ids(
        self, lines: DataFrame, files: Lookup, table: StagingTable
    ) -> DataFrame | None:
        """Count invalid numeric IDs once per input line, even if it produces no output rows."""
        id_pairs = zip(table.fields[:-2], self._id_columns)
        invalid_flags = [
            _is_bad_number(name, f.number.parse_sql(name))
            for f, name in id_pairs
            if f.number
        ]
        if not invalid_flags:
            return None
        count_expr = f"{' + '.join(invalid_flags)} AS bad_numbers"
        return self._rows(lines, files).selectExpr("stage_meta_id", count_expr)

    def read_sorted(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return typed rows sorted within each partition, using ranks for transposed tables.

        A table sorted by sample and then gene is the transpose of its source files. Comparing
        strings for every cell would cost more than the rest of staging combined, so columns and
        lines are ranked by name first and the cells are sorted by those ranks.
        """
        *id_fields, label_field, _ = table.fields
        if table.sort_by != tuple(field.name for field in (label_field, *id_fields)):
            return super().read_sorted(lines, files, table, keep_cols)
        ranks = {
            "file_rank": descriptor_number("stage_meta_id"),
            "line_rank": row_index_in_partition(),
        }
        wide_df = (
            self._with_typed_ids(self._rows(lines, files.narrow(_rank_columns)), table)
            .sortWithinPartitions("stage_meta_id", *self._id_columns[: len(id_fields)])
            .withColumns(ranks)
        )
        long_df = self._melt(wide_df, [*keep_cols, *ranks], "column_rank").withColumn(
            "cell_rank", packed_sort_key(file_rank=24, column_rank=18, line_rank=21)
        )
        typed_df = self._as_table(long_df, table, [*keep_cols, "cell_rank"])
        return typed_df.sortWithinPartitions("cell_rank", *table.order).drop(
            "cell_rank"
        )

    @property
    def _id_columns(self) -> list[str]:
        return [f"id_{i}" for i in range(len(self.ids) or 1)]

    def _rows(self, lines: DataFrame, files: Lookup) -> DataFrame:
        """Return each row's IDs, ``cells`` and header ``labels`` (null for ID columns)."""
        last_id_positions = [
            f"int(size(header) - nullif(array_position(reverse(header), {to_sql_literals(name)}), 0))"
            for name in self.ids
        ] or ["0"]
        positions_expr = f"array({', '.join(last_id_positions)}) AS places"
        labels_expr = "transform(header, (c, i) -> if(array_contains(places, i), NULL, c)) AS labels"
        header_lookup = files.narrow(
            lambda df: df.selectExpr("*", positions_expr).selectExpr(
                "* EXCEPT (header)", labels_expr
            )
        )
        # Extract the IDs first to avoid copying arrays into the unpivoted rows.
        id_exprs = (
            f"get(cells, places[{i}]) AS {name}"
            for i, name in enumerate(self._id_columns)
        )
        return data_rows(lines, header_lookup).selectExpr("*", *id_exprs)

    def _melt(
        self, wide_df: DataFrame, keep_cols: Sequence[str], *array_cols: str
    ) -> DataFrame:
        """Unpivot to one row per observation, with its element of each array in ``array_cols``."""
        base_cols = [*keep_cols, *self._id_columns]
        zip_args = ", ".join(["labels", "cells", *array_cols])
        exploded_df = wide_df.selectExpr(
            *base_cols, f"posexplode(arrays_zip({zip_args})) AS (place, entry)"
        )
        long_df = exploded_df.selectExpr(
            *base_cols,
            "place + 1 AS column_no",
            "entry.labels AS column_name",
            "entry.cells AS cell_text",
            *(f"entry.{name}" for name in array_cols),
        )
        is_observed = (
            f"cell_text NOT IN ({to_sql_literals(*self.missing)})"
            if self.missing
            else "true"
        )
        return long_df.where(
            f"column_name IS NOT NULL AND if(cell_text IS NULL, {self.pads}, {is_observed})"
        )

    def _with_typed_ids(self, wide_df: DataFrame, table: StagingTable) -> DataFrame:
        """Parse the IDs once per line, before unpivoting."""
        typed_ids = {
            name: (
                field.number.parse(name)
                if field.number
                else F.expr(_text_or_null(name))
            )
            for field, name in zip(table.fields[:-2], self._id_columns)
        }
        return wide_df.withColumns(typed_ids)

    def _as_table(
        self, long_df: DataFrame, table: StagingTable, keep_cols: Sequence[str]
    ) -> DataFrame:
        id_cols = self._id_columns[: len(table.fields) - 2]
        exprs = [*id_cols, _text_or_null("column_name"), _text_or_null("cell_text")]
        columns = (
            f"{expr} AS `{name}`"
            for expr, name in zip(exprs, table.columns, strict=True)
        )
        return _cast_columns(
            long_df.selectExpr(*keep_cols, *columns),
            table,
            keep_cols,
            unparsed=slice(-2, None),
        )


def _rank_columns(files: DataFrame) -> DataFrame:
    """Add ``column_rank``, an array of each header's zero-based rank by name. Ties share a rank."""
    sorted_header_expr = (
        "sort_array(transform(header, (c, i) -> named_struct('name', c, 'place', i)))"
    )
    ranks_expr = """sort_array(transform(by_name, (cell, rank) -> named_struct(
        'place', cell.place,
        'rank', if(cell.name = get(by_name, rank - 1).name,
            array_position(by_name.name, cell.name) - 1, rank)
    ))).rank"""
    headers_df = files.selectExpr("*", f"{sorted_header_expr} AS by_name")
    return headers_df.selectExpr("* EXCEPT (by_name)", f"{ranks_expr} AS column_rank")


# Split the clinical header lines into cells: display names, descriptions, types, priorities, IDs.
_OPENING_CELLS_EXPR = f"""transform(opening, (line, i) ->
    split(trim(if(i < {NUM_OPENING_LINES - 1}, regexp_replace(line, '^#+', ''), line)), chr(9)))"""


@dataclass(frozen=True)
class ClinicalValuesLayout(MatrixLayout):
    """The values of a clinical file, whose first five lines define its attributes."""

    name: str = "clinical"
    ids: tuple[str, ...] = CLINICAL_IDS
    missing: tuple[str, ...] = (NA, NOT_AVAILABLE)
    pads: bool = True

    def fault_sql(self) -> str:
        return f"""CASE
            WHEN array_size(filter(opening, line -> trim(line) != '')) < {NUM_OPENING_LINES}
                THEN 'one of the first five lines is lacking or empty'
            WHEN size(array_distinct(transform({_OPENING_CELLS_EXPR}, cells -> size(cells)))) > 1
                THEN 'the first five lines differ in width'
            ELSE {super().fault_sql()}
        END"""


@dataclass(frozen=True)
class ClinicalDefinitionsLayout(Layout):
    """The first five lines of a clinical file, transposed into one row per attribute."""

    name: str = "clinical"
    reads_lines: ClassVar[bool] = False

    def fault_sql(self) -> str:
        return ClinicalValuesLayout().fault_sql()

    def read_text(
        self,
        lines: DataFrame,
        files: Lookup,
        table: StagingTable,
        keep_cols: Sequence[str],
    ) -> DataFrame:
        attr_cols = ["display_name", "description", "attr_type", "priority", "attr_id"]
        headers_df = files.rows.selectExpr(
            *keep_cols, f"{_OPENING_CELLS_EXPR} AS grid"
        ).selectExpr(
            *keep_cols,
            *(f"get(grid, {i}) AS {name}" for i, name in enumerate(attr_cols)),
        )
        return (
            headers_df.selectExpr(
                *keep_cols, f"inline(arrays_zip({', '.join(attr_cols)}))"
            )
            .where(f"attr_id NOT IN ({to_sql_literals(*CLINICAL_IDS)})")
            .selectExpr(*keep_cols, *_alias_cells(table.columns, table))
        )


HEADERLESS = HeaderlessLayout()
RECORD = RecordLayout()
CLINICAL_VALUES = ClinicalValuesLayout()
CLINICAL_DEFINITIONS = ClinicalDefinitionsLayout()
GENE_MATRIX = MatrixLayout("gene_matrix", GENE_IDS, missing=(NA,), pads=True)
SPARSE_MATRIX = MatrixLayout("sparse_matrix", missing=(NA,))
FULL_MATRIX = MatrixLayout("full_matrix")
