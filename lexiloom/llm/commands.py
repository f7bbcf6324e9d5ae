"""Apply a corpus operator to a Parquet table and write the result to a new table.

Each command is a function that takes the input DataFrame; its other parameters become CLI flags.
"""

import argparse
import inspect
import json

from pyspark.sql import DataFrame

from lexiloom.execution.folders import require_new_path
from lexiloom.execution.literals import literal_table
from lexiloom.execution.partitions import ensure_parallelism
from lexiloom.execution.session import get_session
from lexiloom.execution.snapshots import temporary_snapshots
from lexiloom.llm.chat import format_conversations
from lexiloom.llm.decontamination import drop_contaminated
from lexiloom.llm.fingerprints import fingerprint_documents
from lexiloom.llm.language import identify_language, fit_prototypes
from lexiloom.llm.licenses import scan_licenses
from lexiloom.llm.line_dedup import remove_repeated_lines
from lexiloom.llm.mixing import mixed_documents, plan_mix
from lexiloom.llm.sharding import assign_shards, write_shards
from lexiloom.llm.simhash import drop_near_duplicates
from lexiloom.llm.substring_dedup import remove_repeated_substrings
from lexiloom.sources.tables import write_table


def _identify_languages(
    docs: DataFrame, examples: str, max_examples: int = 10_000
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from a model fit on ``examples``, a ``(text, lang)`` table."""
    labelled = docs.sparkSession.read.parquet(examples)
    return identify_language(
        ensure_parallelism(docs), fit_prototypes(labelled, max_examples=max_examples)
    )


def _add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column whose values are comparable within the same run."""
    return fingerprint_documents(ensure_parallelism(docs))


def _decontaminate(
    docs: DataFrame, benchmark: str, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Drop documents that contain an item from the ``(item_id, text)`` table ``benchmark``."""
    items = docs.sparkSession.read.parquet(benchmark)
    return drop_contaminated(
        ensure_parallelism(docs), items, error_rate=error_rate, min_chars=min_chars
    )


def _detect_licenses(docs: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Add the ``licenses`` that each document declares, and its ``notices``."""
    return scan_licenses(ensure_parallelism(docs), tolerance=tolerance)


def _format_chat(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training text with a loss mask."""
    return format_conversations(turns, trained_role=trained_role)


def _mix_sources(
    docs: DataFrame,
    weights: str,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample sources to match ``weights``, a JSON object such as {"web": 3}."""
    weight_rows = [
        (source, float(weight)) for source, weight in json.loads(weights).items()
    ]
    source_weights = literal_table(
        docs.sparkSession, weight_rows, "source string, weight double"
    )
    return mixed_documents(
        docs, plan_mix(docs, source_weights, budget, max_epochs, seed=seed)
    )


def _shard(docs: DataFrame, shards: int) -> DataFrame:
    """Write ``shard=N`` partitions of roughly equal byte size, co-locating identical texts."""
    return assign_shards(docs, shards)


COMMANDS = {
    "languages": _identify_languages,
    "near-dedup": drop_near_duplicates,
    "line-dedup": remove_repeated_lines,
    "substring-dedup": remove_repeated_substrings,
    "fingerprints": _add_fingerprints,
    "decontaminate": _decontaminate,
    "licenses": _detect_licenses,
    "chat": _format_chat,
    "mix": _mix_sources,
    "shard": _shard,
}


def main(argv: list[str] | None = None) -> None:
    """Run the selected command and print its input and output row counts."""
    args = vars(_build_parser().parse_args(argv))
    name, input_path, output_path = (
        args.pop(key) for key in ("command", "input", "output")
    )
    spark = get_session()
    require_new_path(spark, output_path)
    input_df = spark.read.parquet(input_path)
    write = write_shards if name == "shard" else write_table
    with temporary_snapshots():
        output_df = write(COMMANDS[name](input_df, **args), output_path)
    print(f"{name}: {input_df.count()} rows read, {output_df.count()} written")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lexiloom.llm", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, operator in COMMANDS.items():
        docstring = inspect.getdoc(operator)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder for the result")
        _, *params = inspect.signature(operator).parameters.values()
        for param in params:
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation,
                default=param.default,
                required=required,
                help="required" if required else "default: %(default)s",
            )
    return parser
