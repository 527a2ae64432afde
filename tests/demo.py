"""A synthetic three-patient test study whose expected results are computed by hand."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortmill.dataset import SCHEMAS
from cohortmill.sources.uploads import LineTable
from tests.support import make_df


def tsv(*lines: str) -> list[str]:
    """Convert pipe-delimited lines to tab-delimited lines."""
    return [line.replace("|", "\t") for line in lines]


def descriptor(
    kind: str, data_filename: str, study: str = "demo", **overrides: str
) -> list[str]:
    """Build the lines of a descriptor file. ``kind`` has the form ``ALTERATION/DATATYPE``."""
    alteration, datatype = kind.split("/")
    properties = {
        "cancer_study_identifier": study,
        "genetic_alteration_type": alteration,
        "datatype": datatype,
        "data_filename": data_filename,
    }
    return [f"{key}: {value}" for key, value in (properties | overrides).items()]


def study_files(study: str = "demo") -> dict[str, list[str]]:
    """Return the lines of each study file, keyed by relative path."""
    return {
        "meta_study.txt": [
            f"cancer_study_identifier: {study}",
            "type_of_cancer: lung",
            "description: Pilot: it's three patients",
            "reference_genome: hg19",
        ],
        "case_lists/all.txt": tsv(
            f"cancer_study_identifier: {study}", "case_list_ids: S1|S2"
        ),
        "meta_types.txt": descriptor("CANCER_TYPE/CANCER_TYPE", "types.txt", study),
        "types.txt": tsv("lung|Lung Cancer|Gray|LUNG|tissue", "skin|Skin Cancer|Black"),
        "meta_patient.txt": descriptor(
            "CLINICAL/PATIENT_ATTRIBUTES", "patients.txt", study
        ),
        "patients.txt": tsv(
            "#Patient|Age|Sex",
            "#Identifier|Age at diagnosis|Reported sex",
            "#STRING|NUMBER|STRING",
            "#1|1|2",
            "PATIENT_ID|AGE|SEX",
            "P1|61|Female",
            "P2|NA|",
            "P3|[Not Available]|NA",
        ),
        "meta_sample.txt": descriptor(
            "CLINICAL/SAMPLE_ATTRIBUTES", "samples.txt", study
        ),
        "samples.txt": tsv(
            "#Sample|Patient|Sample type|Purity",
            "#Identifier|Identifier|Kind of sample|Tumour fraction",
            "#STRING|STRING|STRING|NUMBER",
            "#1|1|1|1",
            "SAMPLE_ID|PATIENT_ID|SAMPLE_TYPE|PURITY",
            "S1|P1|Primary|0.8",
            "S2|P2|NA|0.5",
            "S3|P3|Metastasis|NA",
        ),
        "meta_cna.txt": descriptor(
            "COPY_NUMBER_ALTERATION/DISCRETE",
            "cna.txt",
            study,
            stable_id="cna",
            profile_name="CNA",
        ),
        "cna.txt": tsv(
            "Hugo_Symbol|Entrez_Gene_Id|S1|S2", "GENEA|101|-2|NA", "GENEB||0|high"
        ),
        "meta_mutations.txt": descriptor(
            "MUTATION_EXTENDED/MAF",
            "maf.txt",
            study,
            stable_id="mutations",
            profile_name="Calls",
        ),
        "maf.txt": tsv(
            "#a comment",
            "Hugo_Symbol|Entrez_Gene_Id|NCBI_Build|Chromosome|Start_Position|End_Position|"
            "Variant_Classification|Reference_Allele|Tumor_Seq_Allele1|Tumor_Seq_Allele2|"
            "Tumor_Sample_Barcode|HGVSp_Short|t_alt_count|t_ref_count|ONCOTATOR_CODON_CHANGE",
            "GENEA|101|GRCh37|1|100|100|Missense_Mutation|C|C|T|S1|p.A1V|40|60|c.2C>T",
            "GENEA|101|GRCh37|1|100|100|Missense_Mutation|C|C|G|S2|p.A1G|NA|NA|NA",
            "GENEB|NA|GRCh37|2|200|200|Silent|G|G|A|S1|p.L2L|80|20|NA",
            "GENEB|103|GRCh37|3|300|300|Nonsense_Mutation|T|T|C|S2|p.G3*|10|90|NA",
            "NOSUCH|NA|GRCh37|4|400|400|Silent|A|A|G|S1|p.K4K|0|9|NA",
            "GENEA|101|GRCh37|1|500|500|Silent|A|A|T|S3|p.P5P|5|5|NA",
        ),
    }


def make_uploads(spark: SparkSession, **uploads: Mapping[str, list[str]]) -> LineTable:
    """Create one upload per keyword argument, with its files in a directory named ``study``."""
    rows = [
        (f"{upload}/study/{name}", line_no, text)
        for upload, files in uploads.items()
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return LineTable(make_df(spark, rows, SCHEMAS["study_files"]))


def write_files(directory: Path, files: Mapping[str, list[str]]) -> str:
    """Write the files under a directory and return its path."""
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the gene and reference genome lookup tables."""
    rows_by_table = {
        "gene": [(101, "GENEA"), (102, "GENEB"), (103, "GENEC")],
        "reference_genome": [(1, "hg19"), (2, "hg38")],
    }
    return {
        name: make_df(spark, rows, SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
