"""Human-readable report of duplicate clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit, when

from ticketloom.runtime import materialize
from ticketloom.sinks.text import write_lines

# Report text templates.
TITLE = "{encoder} issue clusters by Program"
THRESHOLD_LINE = "Cosine similarity threshold: {threshold:.4f}"
PROGRAM_LINE = "Program: %s"
CLUSTER_LINE = "  Cluster %d: %s"
NO_CLUSTERS_MESSAGE = "No multi-issue clusters found."


def write_report(
    clusters: DataFrame,
    output_dir: str,
    encoder_name: str,
    threshold: float,
    single_file: bool = False,
) -> str:
    """Publish the report with one section per program, and return the new version's directory.

    Args:
        clusters: ``program``, ``cluster_no`` and ``issue_keys`` of each cluster.
        encoder_name: The encoder that produced the embeddings, shown in the title.
    """
    heading = when(
        col("cluster_no") == 1, format_string(f"\n{PROGRAM_LINE}", "program")
    )
    line = concat_ws(
        "\n", heading, format_string(CLUSTER_LINE, "cluster_no", "issue_keys")
    )
    body = materialize(clusters.select("program", "cluster_no", line.alias("line")))

    header_lines = [
        TITLE.format(encoder=encoder_name),
        THRESHOLD_LINE.format(threshold=threshold),
    ]
    if not body.rows:
        header_lines += ["", NO_CLUSTERS_MESSAGE]
    single_row_df = clusters.sparkSession.range(1, numPartitions=1)
    # The header row has a null program, so it sorts first.
    lines = body.frame.unionByName(
        single_row_df.select(lit("\n".join(header_lines)).alias("line")), True
    )
    return write_lines(lines, output_dir, ["program", "cluster_no"], single_file)
