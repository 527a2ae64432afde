"""Generates a small randomized dataset of dirty data that still conforms to the schemas.

All data is synthetic, and much of it is intentionally invalid. Values are sampled from small pools
so that duplicates, conflicts and ties are common.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.dataset import OPTIONAL_SCHEMAS, SCHEMAS
from cohortmill.functions.text import BYTE_ORDER_MARK
from cohortmill.sources.zone import Status
from cohortmill.staging import routes
from cohortmill.staging.layouts import (
    CLINICAL_IDS,
    ClinicalValuesLayout,
    MatrixLayout,
    RecordLayout,
)
from cohortmill.staging.routes import Route

NUMBERS = [
    "0",
    "1",
    "2",
    "-2",
    "+7",
    "007",
    "40",
    "300",
    "9000000",
    "0.2",
    "-0.2",
    ".5",
    "1.",
    "1e-50",
]
INVALID_NUMBERS = [
    "",
    "NA",
    " 2",
    "2 ",
    "NaN",
    "inf",
    "1,5",
    "1f",
    "0x1",
    "1e39",
    "1e999",
    "4294967296",
    "٣",
]
TEXTS = [
    "",
    "NA",
    "[Not Available]",
    "a",
    "A",
    " a",
    'q"q',
    "it's",
    "\\n",
    "#x",
    "é",
    "e\u0301",
    "\uffee",
    "𝛼",
    "x\ry",
]
STUDIES = ["one", "two", "Two", "th/ré e", "four"]
PATIENTS = ["P1", "P2", "P3", "P4", "P5", "p1", "NA", ""]
SAMPLES = [*(f"S{number}" for number in range(12)), "s1 ", "ſ1", ""]
GENES = [
    (1, "GA"),
    (2, "GB"),
    (3, "GB"),
    *((number, f"G{number}") for number in range(4, 15)),
]
GENE_SYMBOLS = [*(symbol for _, symbol in GENES), "ga", "NOPE", ""]
CANCER_TYPES = ["lung", "skin", "t1", "t2", "t3", "t4", "t5", "t6", ""]
ATTRIBUTE_VALUES = {
    "SAMPLE_TYPE": ["Primary", "Metastasis", "", None],
    "PURITY": ["0.5", "0.9", "1", "7", "high", None],
    "OS_MONTHS": ["0", "-0", "1", "1.0", "1e0", "2.5", "-1", "soon", None],
    "OS_STATUS": ["1:DECEASED", "1:DECEASED", "0:LIVING", "dead", None],
    "FLAG": ["true", "FALSE", "falſe", "true\n", "yes", None],
    "NO\tTE": ["a\tb", "c\nd", "1\n", *TEXTS],
    "PATIENT_ID": ["P1", "P2"],
    "": ["x"],
}


def write_dataset(output_dir: Path, seed: int | None) -> str:
    """Write a random dataset, or empty tables if seed is None. Requires an active Spark session."""
    return write_tables(
        output_dir, {} if seed is None else _RandomDatasetBuilder(seed).tables()
    )


def write_tables(output_dir: Path, rows: dict[str, list[dict]]) -> str:
    """Write each table as Parquet. Tables missing from `rows` are written empty."""
    for name, ddl in (SCHEMAS | OPTIONAL_SCHEMAS).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _RandomDatasetBuilder(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        change_sets = [f"cs{number}" for number in range(14)]
        meta_rows = [
            self.descriptor(number, self.choice(change_sets)) for number in range(90)
        ]
        meta_ids = [row["stage_meta_id"] for row in meta_rows] + ["dangling"]
        meta_rows[0] |= {
            "genetic_alteration_type": "MRNA_EXPRESSION",
            "datatype": "CONTINUOUS",
        }

        def make_staged_rows(count: int, row_factory, id_pool=meta_ids) -> list[dict]:
            rows = [
                {"stage_meta_id": self.choice(id_pool)} | row_factory()
                for _ in range(count)
            ]
            return rows + self.sample(rows, count // 10)

        mutations = make_staged_rows(900, self.mutation)
        copied_mutations = [
            row | {"tumor_sample_barcode": "S11"}
            for row in mutations
            if row["tumor_sample_barcode"] == "S0"
        ]
        tables = {
            "study_files": self.study_files(),
            "change_set_log": [
                self.log_entry(self.choice(change_sets)) for _ in range(90)
            ],
            "staged_meta": meta_rows,
            "staged_cancer_types": make_staged_rows(14, self.cancer_type),
            "staged_attributes": make_staged_rows(400, self.definition),
            "staged_patient_values": make_staged_rows(450, self.clinical_value),
            "staged_sample_values": make_staged_rows(300, self.clinical_value),
            "staged_maf": [
                row for row in mutations if row["tumor_sample_barcode"] != "S11"
            ]
            + copied_mutations,
            "staged_structural_variants": make_staged_rows(100, self.rearrangement),
            "staged_gene_values": make_staged_rows(600, self.gene_value)
            + make_staged_rows(500, self.gene_value, meta_ids[:1]),
            "gene": [
                {"entrez_gene_id": key, "hugo_gene_symbol": symbol}
                for key, symbol in GENES
            ],
            "reference_genome": [
                {"reference_genome_id": key, "genome_name": "hg19"} for key in (4, 2)
            ],
            "staged_allele_segments": make_staged_rows(3000, self.allele_segment),
            "tagged_study_files": self.tagged_files(),
        }
        tables["study_files"] += self.assay_files()
        return tables

    def allele_segment(self) -> dict:
        numeric_columns = (
            "loc_start",
            "loc_end",
            "total_copy_number",
            "minor_copy_number",
        )
        segment = {
            name: self.choice([-1, 0, 1, 2, 5, 6, 9, None]) for name in numeric_columns
        }
        return segment | {
            "sample_id": self.choice(SAMPLES),
            "chromosome": self.choice("1X"),
        }

    def tagged_files(self) -> list[dict]:
        entries = [
            "a:",
            "b: ",
            ":",
            "c: d: e",
            "- f:",
            "-  g",
            "-h: i",
            "-",
            "j",
            "# k",
            "l: #",
            "",
        ]
        rows = []
        for number in range(8):
            meta_lines = [f"tags_file: ../f{self.randrange(9)}/tags"]
            tag_lines = [
                self.choice(["", " ", "  ", "   ", " \t "]) + e
                for e in self.choices(entries, k=50)
            ]
            rows += self.numbered(f"u/f{number}/meta_study", meta_lines)
            rows += self.numbered(f"u/f{number}/tags", tag_lines)
        return rows

    def assay_files(self) -> list[dict]:
        """Generate valid uploads to one study, with dirty data using its patient and sample IDs."""
        subjects = ["P1", "P2", "P3", "S1", "S2", "S3", "S4", "NAME", "a0", "b1", ""]
        ids = ["GA|x", "GB GA  GB|x|y", "|z", "NOPE", "GB|", "S1", "S2", "S3", ""]
        pools = {"patient_id": subjects, "id": subjects, "gene": GENE_SYMBOLS}
        pools["genes_in_region"] = ["GA, GB,GA,", " ,", "NA", "NOPE,\u00a0GA"]
        cells = [*NUMBERS, *INVALID_NUMBERS, ">8", "<.5", ">", "> 1", "<1e999"]
        matrix_routes = [
            routes.PROTEIN_LEVELS,
            routes.GENERIC_ASSAYS,
            routes.GENE_PANELS,
        ]
        record_routes = [
            routes.TIMELINE,
            routes.CNA_SEGMENTS,
            routes.GISTIC_PEAKS,
            routes.MUTSIG,
        ]
        rows = []
        sample_header = [*CLINICAL_IDS, "SAMPLE_TYPE"]
        for number in range(8):
            study_line = "cancer_study_identifier: assayed"
            files = (
                {"meta_study": [study_line, "type_of_cancer: lung"]}
                if number in (1, 5)
                else {}
            )
            patients = [[self.choice(subjects[:3]), "61"]]
            samples = [
                [*map(self.choice, (subjects[:3], subjects[3:7], "ab"))]
                for _ in range(4)
            ]
            tables = [
                (
                    routes.PATIENT_VALUES,
                    [["#a", "b"]] * 4 + [["PATIENT_ID", "AGE"], *patients],
                ),
                (
                    routes.SAMPLE_VALUES,
                    [["#a", "b", "c"]] * 4 + [sample_header, *samples],
                ),
            ]
            for route in matrix_routes * 2 + [routes.GENESET_SCORES] * 3:
                body = [
                    [self.choice(ids), *self.choices(cells, k=self.randint(4, 7))]
                    for _ in range(5)
                ]
                tables.append((route, [["id", *self.choices(subjects, k=6)], *body]))
            for route in record_routes:
                header = [*(field.source for field in route.table.fields), "AGENT"]
                body = [
                    [self.choice(pools.get(name, cells)) for name in header]
                    for _ in range(6)
                ]
                tables.append((route, [header, *body, body[0]]))
            for index, (route, lines) in enumerate(tables):
                alteration, datatype = self.choice(route.types[:2]).split("/")
                files[f"d{index}"] = ["\t".join(line) for line in lines]
                files[f"meta_{index}"] = [
                    study_line,
                    f"genetic_alteration_type: {alteration}",
                    f"datatype: {datatype}",
                    f"data_filename: d{index}",
                    f"stable_id: {self.choice('abcd')}{index - 2}",
                    self.choice(
                        [
                            "profile_name: x",
                            "profile_name: x",
                            "profile_name: x",
                            "no: name",
                        ]
                    ),
                    f"patient_level: {self.choice(['true', '1', 'TRUE', '', ''])}",
                ]
            for name, lines in files.items():
                rows += self.numbered(f"v{number}/f/{name}", lines)
        return rows

    def log_entry(self, change_set_id: str) -> dict:
        status = self.choice(
            [*Status, Status.FINISHED_STAGING, Status.FINISHED_STAGING, "FINISHED_X"]
        )
        logged_at = datetime(2024, 1, 1, 22, tzinfo=UTC) + timedelta(
            minutes=30 * self.randrange(9)
        )
        return {
            "change_set_id": change_set_id,
            "status": str(status),
            "logged_at": logged_at,
        }

    def descriptor(self, number: int, change_set_id: str) -> dict:
        alteration, datatype = self.choice(
            [("MUTATION_EXTENDED", "MAF")] * 4
            + [
                ("MUTATION_UNCALLED", "MAF"),
                ("CLINICAL", "PATIENT_ATTRIBUTES"),
                (None, None),
            ]
            + [("COPY_NUMBER_ALTERATION", "DISCRETE"), ("", "DISCRETE_LONG")]
        )
        optional = {
            "type_of_cancer": (0.13, CANCER_TYPES),
            "profile_name": (0.6, TEXTS),
            "description": (0.5, TEXTS),
            "reference_genome": (0.7, ["hg19", "HG19", ""]),
            "pivot_threshold": (0.7, NUMBERS + INVALID_NUMBERS),
            "patient_level": (0.5, ["true", "1", "TRUE", ""]),
            "show_profile_in_analysis_tab": (0.5, ["true", "1", "True"]),
            "case_list_ids": (0.4, ["", " \t", "S1\t S2 \t\tS1\tS99\t\u00a0S3"]),
        }
        return {
            "stage_meta_id": f"m{number}",
            "change_set_id": change_set_id,
            "cancer_study_identifier": self.choice([*STUDIES, *STUDIES, "", None]),
            "genetic_alteration_type": alteration,
            "datatype": datatype,
            "stable_id": self.choice(["a", "a", "b", "", None]),
            "other": {
                k: self.choice(pool)
                for k, (prob, pool) in optional.items()
                if self.random() < prob
            },
        }

    def cancer_type(self) -> dict:
        return {
            "type_of_cancer": self.choice(CANCER_TYPES),
            "parent_type_of_cancer": self.choice([*CANCER_TYPES, None]),
        }

    def definition(self) -> dict:
        attr_type = self.choice(["NUMBER", "number", "BOOLEAN", "ſtring", "", None])
        return {
            "attr_id": self.choice(list(ATTRIBUTE_VALUES)),
            "attr_type": attr_type,
            "priority": self.choice([1, None]),
        }

    def clinical_value(self) -> dict:
        attribute = self.choice(list(ATTRIBUTE_VALUES))
        return {
            "patient_id": self.choice(PATIENTS),
            "sample_id": self.choice(SAMPLES[:9] + [""]),
            "attr_id": attribute,
            "attr_value": self.choice(ATTRIBUTE_VALUES[attribute]),
        }

    def mutation(self) -> dict:
        read_counts = [0, 3, 10, 2**31 - 1, -1, None]
        protein_changes = [
            "p.A12V",
            "p.A012G",
            "p.a12V",
            "p.K1234567890fs",
            "p.K123456789fs",
            "p.*5L",
            "",
        ]
        return {
            "hugo_symbol": self.choice(GENE_SYMBOLS),
            "entrez_gene_id": self.choice([1, 2, 0, -1, None, None, None, None]),
            "ncbi_build": self.choice(["37", ""]),
            "chromosome": self.choice(["1", "1", "X", ""]),
            "start_position": self.choice([5, 6, None]),
            "end_position": self.choice([5, None]),
            "strand": self.choice(["+", "", None]),
            "variant_classification": self.choice(
                ["Missense_Mutation", "Silent", "silent", ""]
            ),
            "reference_allele": self.choice(["A", "A", ""]),
            "tumor_seq_allele1": self.choice(["A", "C", "", None]),
            "tumor_seq_allele2": self.choice(["G", "G", ""]),
            "tumor_sample_barcode": self.choice(SAMPLES),
            "hgvsp_short": self.choice(protein_changes),
            "t_alt_count": self.choice(read_counts),
            "t_ref_count": self.choice(read_counts),
            "other": {
                "oncotator_protein_pos_start": self.choice(NUMBERS + INVALID_NUMBERS)
            },
        }

    def rearrangement(self) -> dict:
        sites = {
            f"site{site}_hugo_symbol": self.choice([*GENE_SYMBOLS, None])
            for site in (1, 2)
        }
        return sites | {
            "sample_id": self.choice(SAMPLES),
            "sv_status": "",
            "ncbi_build": "37",
        }

    def gene_value(self) -> dict:
        sample = self.choice(SAMPLES)
        symbol = self.choice([*GENE_SYMBOLS, None])
        noise = self.choice([-2, 2, 0, -0.0, 0.1, 3, float("nan"), float("inf"), None])
        trend = SAMPLES.index(sample)
        value = {"G4": 0.1, "G5": trend, "G6": 1e6 - trend + self.random()}.get(
            symbol, noise
        )
        return {
            "hugo_symbol": symbol,
            "entrez_gene_id": None,
            "sample_id": sample,
            "gene_value": value,
        }

    def study_files(self) -> list[dict]:
        files: dict[str, list[str]] = {
            "bare/README": ["x: y"],
            "bare/f/meta_none": ["no colon"],
        }
        line_routes = [
            route for route in routes.STANDARD_ROUTES if route.layout.reads_lines
        ]
        publish_routes = [routes.PATIENT_VALUES, routes.SAMPLE_VALUES, routes.MUTATIONS]
        analysis_routes = [
            routes.TIMELINE,
            routes.CNA_SEGMENTS,
            routes.GISTIC_PEAKS,
        ] * 12
        for number in range(60):
            folder = f"u{number // 2:02d}/f {number}"
            study = self.choice([*STUDIES, ""])
            shared_meta = [f"cancer_study_identifier: {study}"]
            if self.random() < 0.3:
                tags = ["tags_file: tags", "groups: a; b;;a", "#note:", ": x"]
                files[f"{folder}/meta_study"] = [
                    *shared_meta,
                    "type_of_cancer: lung",
                    *tags,
                ]
                files[f"{folder}/tags"] = ["#comment", "site: a:b ", "pilot", "\t: x"]
            files[f"{folder}/case_lists/_all"] = [
                "k: 1",
                "\x0bk\t:\x0c2: 3\u00a0",
                "K:",
            ]
            files[f"{folder}/case_lists/deep/meta_x"] = ["k: 1"]
            selected_routes = (
                analysis_routes
                if number < 2
                else self.sample(line_routes, 2) + publish_routes
            )
            for index, route in enumerate(selected_routes):
                files |= self.typed_files(folder, index, route, shared_meta)
            files |= self.companion_files(folder)
        rows = [
            row for path, lines in files.items() for row in self.numbered(path, lines)
        ]
        return self.sample(rows, len(rows))

    def typed_files(
        self, folder: str, index: int, route: Route, shared_meta: list[str]
    ) -> dict:
        file_type = self.choice(route.types)
        if self.random() < 0.02:
            file_type = self.choice(
                ["FUSION/FUSION", "FUSION/FUSION", "CLINICAL/", file_type.lower()]
            )
        alteration, datatype = file_type.split("/")
        data_filename = self.choice(
            [f"d{index}", f"./x/..//d{index}", f"../../{folder}/d{index}"]
        )
        if self.random() < 0.03:
            data_filename = self.choice(["gone", "d0", ""])
        meta_lines = [
            f"genetic_alteration_type:{alteration}",
            "data_filename: outdated",
            f" datatype\t: {datatype} ",
            f"data_filename: {data_filename}",
            f"stable_id: {self.choice('ab')}{route.table.name}",
            "profile_name:",
            *shared_meta,
        ]
        return {
            f"{folder}/meta_{index}": meta_lines,
            f"{folder}/d{index}": self.data_file(route),
        }

    def companion_files(self, folder: str) -> dict:
        files = {
            f"{folder}/meta_notes": ["annotations_filename: notes"],
            f"{folder}/notes": self.data_file(routes.DRIVER_ANNOTATIONS),
        }
        resource_types = [
            "DEFINITION",
            "DEFINITION",
            self.choice(["STUDY", "PATIENT", "SAMPLE", "sample"]),
        ]
        for index, resource_type in enumerate(resource_types):
            files[f"{folder}/meta_r{index}"] = [
                f"resource_type: {resource_type}",
                f"data_filename: r{index}",
            ]
            route = (
                routes.RESOURCE_DEFINITIONS if index < 2 else routes.RESOURCE_LINKS[-1]
            )
            files[f"{folder}/r{index}"] = self.data_file(route)
        return files

    def data_file(self, route: Route) -> list[str]:
        header = self.header(route)
        preamble = []
        if isinstance(route.layout, ClinicalValuesLayout):
            for pool in (TEXTS, TEXTS, TEXTS, NUMBERS + INVALID_NUMBERS):
                cells = self.choices(pool, k=len(header) + (self.random() < 0.005))
                preamble.append(self.choice(["#", "## "]) + "\t".join(cells))
        elif self.random() < 0.3:
            preamble = self.choices(["", "#note"], k=self.randrange(8))
        if self.random() < 0.02:
            return [*preamble, "#no header"]
        rows = []
        for _ in range(self.randrange(9)):
            cells = [self.cell(name) for name in header] + ["extra"]
            width = len(header) if self.random() < 0.8 else self.randint(0, len(cells))
            rows += ["\t".join(cells[:width])] * self.choice([1, 1, 1, 2])
        return [*preamble, "\t".join(header), *rows]

    def header(self, route: Route) -> list[str]:
        if isinstance(route.layout, RecordLayout):
            columns = [
                field.source for field in route.table.fields if self.random() < 0.93
            ]
            columns = [
                self.choice([name, name.title(), name.replace("_", ".")])
                for name in columns
            ]
            columns += self.sample(["AGENT", "Zed", "zed0", "É", ""], 2) + ["ZED"] * (
                self.random() < 0.05
            )
            columns = [{"N": "n", "n_total": "N"}.get(name, name) for name in columns]
        else:
            ids = route.layout.ids if isinstance(route.layout, MatrixLayout) else ()
            columns = [name for name in ids if self.random() < 0.98]
            columns += self.choices(
                [*ids, "SAMPLE_TYPE", "SAMPLE_TYPE", "S1", "S2", "NA", ""], k=3
            )
        return self.sample(columns, len(columns))

    def cell(self, column: str) -> str:
        pools = {
            "patient_id": PATIENTS[-4:],
            "sample_id": SAMPLES[-5:],
            "id": SAMPLES[-5:],
            "tumor_sample_barcode": SAMPLES[-5:],
            "hugo_symbol": GENE_SYMBOLS,
            "event_type": ["SPECIMEN", "TREATMENT", "TREATMENT"],
            "resource_id": ["r1", "r2", "NA"],
            "chrom": ["1"],
            "chromosome": ["1"],
        }
        default_pool = NUMBERS * 8 + INVALID_NUMBERS + TEXTS
        return self.choice(pools.get(column.lower().replace(".", "_"), default_pool))

    def numbered(self, path: str, lines: list[str]) -> list[dict]:
        eol = self.choice(["", "", "\r"])
        line_no = self.randrange(-5, 5)
        rows = []
        for index, text in enumerate(lines):
            bom = BYTE_ORDER_MARK * (self.random() < (0.003 if index else 0.3))
            line_no += self.randint(1, 4)
            rows.append(
                {"file_path": path, "line_no": line_no, "line_text": bom + text + eol}
            )
        return rows
