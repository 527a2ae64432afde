"""Catalog, route and validate uploaded files before any rows are written."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.paths import resolve_sibling_path
from cohortmill.functions.text import to_sql_literals
from cohortmill.operators.concurrency import computed_once
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.ordering import number_rows
from cohortmill.sources.lines import extract_file_headers
from cohortmill.sources.uploads import UploadContents, Uploads
from cohortmill.sources.zone import new_run_id
from cohortmill.staging.descriptor_ids import descriptor_id
from cohortmill.staging.routes import DATA_FILE_KEY, STANDARD_ROUTES, Route

# Descriptor keys that are promoted to catalog columns.
FIXED_KEYS = (
    "cancer_study_identifier",
    "genetic_alteration_type",
    "datatype",
    "stable_id",
)

_DESCRIPTOR_COLUMNS = (
    "stage_meta_id",
    "change_set_id",
    "meta_path",
    "genetic_alteration_type",
    "datatype",
)


def build_catalog(descriptors: DataFrame, run_id: str) -> Lookup:
    """Assign each descriptor an ID and split its properties into fixed columns and ``other``.

    Within a change set, IDs sort in path order so that ties between descriptors are broken
    deterministically.
    """
    promoted_keys = (*FIXED_KEYS, DATA_FILE_KEY)
    data_path = F.when(
        F.col(DATA_FILE_KEY) != "", resolve_sibling_path("meta_path", DATA_FILE_KEY)
    )
    catalog = descriptors.selectExpr(
        "change_set_id",
        "meta_path",
        *(f"coalesce(properties['{key}'], '') AS {key}" for key in promoted_keys),
        f"map_filter(properties, (key, _) -> key NOT IN ({to_sql_literals(*promoted_keys)})) AS other",
    ).withColumn("data_path", data_path.otherwise(""))
    numbered = number_rows(catalog, ["change_set_id", "meta_path"], "number").lookup
    return numbered.select(
        descriptor_id("number", run_id).alias("stage_meta_id"), *catalog.columns
    )


class Intake:
    """Catalogs upload descriptors and matches their data files to the given routes.

    Change sets listed in ``skip`` are excluded.
    """

    def __init__(
        self,
        uploads: Uploads,
        routes: Sequence[Route] = STANDARD_ROUTES,
        skip: DataFrame | None = None,
    ):
        self.run = new_run_id()
        self.routes = tuple(dict.fromkeys(routes))
        self._uploads = uploads
        self._skip = skip

    @computed_once
    def catalog(self) -> Lookup:
        """The descriptor catalog, with one row per descriptor."""
        descriptors = self._uploads.descriptors()
        if self._skip is not None:
            descriptors = descriptors.join(self._skip, "change_set_id", "left_anti")
        return build_catalog(descriptors, self.run)

    @computed_once
    def contents(self) -> UploadContents:
        """The contents of the routed files."""
        return self._uploads.read(self._requests.rows.select("file_path", "route"))

    @property
    def lines(self) -> DataFrame:
        """A table of lines that covers all routed files."""
        return self.contents.files.lines

    @computed_once
    def files(self) -> Lookup:
        """One row per descriptor and route, with the file header and an ``outcome``.

        The outcome is ``ok``, ``absent`` or ``faulty``. For faulty files, ``fault`` gives the reason.
        """
        paths = self._requests.select("file_path")
        headers = extract_file_headers(paths.prefilter(self.lines, ["file_path"]))
        fault_cases_sql = " ".join(
            f"WHEN {self._among(r for r in self.routes if r.layout == layout)} "
            f"THEN {layout.fault_sql()}"
            for layout in dict.fromkeys(route.layout for route in self.routes)
        )
        needs_opening_sql = self._among(
            r for r in self.routes if not r.layout.reads_lines
        )
        read_errors = self.contents.files.faults.groupBy("file_path").agg(
            F.min("fault").alias("broken")
        )
        requests = self._requests.rows.join(read_errors, "file_path", "left")
        checked_files = requests.join(headers, "file_path", "left").selectExpr(
            "* EXCEPT (opening)",
            f"CASE WHEN {needs_opening_sql} THEN opening END AS opening",
            f"coalesce(broken, CASE {fault_cases_sql} END) AS fault",
        )
        outcome_sql = """CASE WHEN first_line_no IS NULL AND broken IS NULL THEN 'absent'
            WHEN fault IS NOT NULL THEN 'faulty' ELSE 'ok' END"""
        return Lookup.of(
            checked_files.withColumn("outcome", F.expr(outcome_sql)).drop("broken")
        )

    def unsupported(self) -> DataFrame:
        """Return the descriptors that have a type and a data file but no matching route."""
        route_predicates = [
            route.takes_sql()
            for route in self.routes
            if route.file_key == DATA_FILE_KEY
        ]
        return self.catalog.rows.where(
            f"data_path != '' AND genetic_alteration_type != '' "
            f"AND NOT ({' OR '.join(['false', *route_predicates])})"
        )

    def routing(self) -> DataFrame:
        """Return the layout, target table and validation outcome of each typed descriptor's file."""
        common_columns = ("change_set_id", "stage_meta_id", "meta_path")
        routed = self.files.rows.selectExpr(
            *common_columns,
            "staging_table",
            "layout",
            "file_path AS data_path",
            "outcome",
            "fault AS detail",
        )
        unsupported = self.unsupported().selectExpr(
            *common_columns,
            "'' AS staging_table",
            "'' AS layout",
            "data_path",
            "'unsupported' AS outcome",
            "'no route for ' || genetic_alteration_type || '/' || datatype AS detail",
        )
        return routed.unionByName(unsupported)

    def readable(self, routes: Sequence[Route], files: Lookup | None = None) -> Lookup:
        """Filter ``files`` (default: all) to the readable files of the given routes."""
        return (files or self.files).where(f"outcome = 'ok' AND {self._among(routes)}")

    def read(self, route: Route, passthrough_columns: Sequence[str]) -> DataFrame:
        """Read a route's typed rows directly from its files, keeping ``passthrough_columns``."""
        return route.layout.read(
            self.lines, self.readable([route]), route.table, passthrough_columns
        )

    def _among(self, routes: Iterable[Route]) -> str:
        return f"route IN ({', '.join(['-1', *(str(self.routes.index(r)) for r in routes)])})"

    @computed_once
    def _requests(self) -> Lookup:
        route_structs_sql = ", ".join(
            f"""if({route.takes_sql()}, named_struct(
                'route', {route_index},
                'staging_table', {to_sql_literals(route.table.name)},
                'layout', {to_sql_literals(route.layout.name)},
                'file_name', {route.file_name_sql()}), NULL)"""
            for route_index, route in enumerate(self.routes)
        )
        return self.catalog.narrow(
            lambda catalog: catalog.selectExpr(
                *_DESCRIPTOR_COLUMNS, f"inline(array({route_structs_sql}))"
            )
            .where("file_name != ''")
            .withColumn("file_path", resolve_sibling_path("meta_path", "file_name"))
            .drop("file_name")
        )
