"""Report queries over a dataset directory.

Reports that use the entity registry preview the production data without publishing anything.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.analysis import (
    cancer_types,
    clinical,
    expression,
    identity,
    mutations,
    screens,
    uploads,
)
from cohortmill.analysis.patient_files import build_patient_lines, write_patient_files
from cohortmill.analysis.prediction import cross_validated_types
from cohortmill.dataset import open_dataset, read_table, read_uploaded_files
from cohortmill.operators.materialize import write_scratch
from cohortmill.publishing.roster import EntityRegistry
from cohortmill.sources import storage


def _load_roster(spark: SparkSession, data_dir: str) -> EntityRegistry:
    return EntityRegistry(open_dataset(spark, data_dir))


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return expression.expression_cells(open_dataset(spark, data_dir))


def clinical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's patients by clinical attribute and value."""
    return clinical.value_counts(_load_roster(spark, data_dir).patient_values())


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each study's overall survival by the Kaplan-Meier method."""
    return clinical.kaplan_meier(_load_roster(spark, data_dir).patient_values())


def survival_by_mutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every mutated gene in each study for a difference in overall survival."""
    return screens.log_rank_by_gene(_load_roster(spark, data_dir))


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every gene's expression between the samples with and without each mutated gene."""
    return screens.expression_by_mutation(_load_roster(spark, data_dir))


def export_patient_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide patient file per study to the scratch directory and return the lines."""
    lines = write_scratch(
        build_patient_lines(_load_roster(spark, data_dir).patient_values())
    )
    write_patient_files(lines, storage.new_scratch_path(spark, "patient-files"))
    return lines


def gene_mutation_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's genes by the number of mutated samples."""
    return mutations.gene_frequencies(_load_roster(spark, data_dir))


def sample_mutation_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's non-silent variant count and median allele fraction."""
    return mutations.mutation_burden(_load_roster(spark, data_dir))


def mutation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find protein positions that are mutated in three or more samples across all studies."""
    return mutations.hotspots(_load_roster(spark, data_dir))


def gene_alteration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each sample's mutated, amplified, deleted and rearranged genes."""
    return mutations.alteration_matrix(_load_roster(spark, data_dir))


def gene_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise co-occurrence odds ratios for each study's ten most mutated genes."""
    return mutations.cooccurrence(_load_roster(spark, data_dir))


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct variant, gene and sample counts to size a publish run."""
    return mutations.estimate_distinct_counts(open_dataset(spark, data_dir))


def expression_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-gene z-scores for each expression profile."""
    return expression.zscores(_cells(spark, data_dir))


def gene_coexpression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each expression profile's strongly correlated gene pairs."""
    return expression.coexpression(_cells(spark, data_dir))


def cluster_expression_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each expression profile's samples into three subtypes."""
    return expression.cluster_subtypes(_cells(spark, data_dir))


def expression_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-component PCA on each profile's samples to reveal batch effects and outliers."""
    return expression.principal_components(_cells(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each staged matrix to detect incorrectly scaled files."""
    return expression.value_quantiles(read_table(spark, data_dir, "staged_gene_values"))


def specimen_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior and ongoing treatments for each specimen in the uploaded timelines."""
    return uploads.treatment_history(read_uploaded_files(spark, data_dir))


def fraction_genome_altered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sample's genome gained or lost, from the uploaded segments."""
    return uploads.altered_genome_fractions(read_uploaded_files(spark, data_dir))


def peak_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples whose segments overlap each uploaded copy-number peak."""
    return uploads.peak_support(read_uploaded_files(spark, data_dir))


def cancer_type_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cancer type's ancestors with their distance, and flag cycles."""
    return cancer_types.get_ancestors(_load_roster(spark, data_dir))


def cancer_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies and patients per cancer type, including its subtypes."""
    return cancer_types.rollup_by_cancer_type(_load_roster(spark, data_dir))


def gene_identifier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gene ids connected by shared symbols so they can be corrected together."""
    return identity.group_connected_genes(open_dataset(spark, data_dir))


def similar_sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sample pairs whose shared variants suggest they come from the same tumour."""
    return identity.same_tumour_pairs(
        identity.variant_sets(_load_roster(spark, data_dir))
    )


def group_duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples from the same tumour and select a canonical sample for cross-study counts."""
    return identity.same_tumour_groups(
        identity.variant_sets(_load_roster(spark, data_dir))
    )


def predict_cancer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's cancer type from its mutated genes to find mislabelled samples."""
    return cross_validated_types(_load_roster(spark, data_dir))
