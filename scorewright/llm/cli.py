"""Run corpus operators. Each command reads Parquet and writes to a directory named after it."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from scorewright.cli.commands import CommandRegistry, run_command
from scorewright.llm import queries
from scorewright.llm.contamination import MatchSettings, drop_contaminated, find_leaks
from scorewright.llm.languages import fit_languages, identify_languages
from scorewright.llm.lexicon_fit import fit_lexicon
from scorewright.llm.licenses import scan_licenses
from scorewright.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from scorewright.llm.neighbours import TARGET_RECALL, nearest_neighbours
from scorewright.llm.packing import pack
from scorewright.llm.pieces import tokenize_into_pieces, assemble_sequences
from scorewright.llm.repeats import MIN_BYTES, find_repeats, remove_repeats
from scorewright.llm.sharding import assign_shards, write_shards
from scorewright.llm.token_counts import count_tokens
from scorewright.llm.tokens import read_tokenizer
from scorewright.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from scorewright.sources.folders import write_result

Operator = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the session configured by ``spark-submit``, or on a local session."""
    parser = ArgumentParser(prog="scorewright.llm", description=__doc__)
    commands = CommandRegistry(parser)

    toxicity = _add_operator_command(commands, "toxicity", _score_toxicity)
    toxicity.add_argument(
        "--labels", help="table of doc_id and toxic to learn further terms from"
    )
    near_duplicates = _add_operator_command(
        commands, "near-duplicates", _find_near_duplicates
    )
    near_duplicates.add_argument(
        "--threshold", type=float, default=NearDuplicateSettings.threshold
    )
    repeats = _add_operator_command(commands, "repeats", _find_repeated_passages)
    repeats.add_argument("--min-bytes", type=int, default=MIN_BYTES)
    leaks = _add_operator_command(commands, "leaks", _detect_contamination)
    leaks.add_argument("--benchmark", required=True, help="table of item_id and text")
    leaks.add_argument("--error-rate", type=float, default=MatchSettings.error_rate)
    for subparser in (toxicity, near_duplicates, repeats, leaks):
        subparser.add_argument(
            "--remove", action="store_true", help="write the corpus without them"
        )

    tokens = _add_operator_command(commands, "tokens", _count_tokens)
    sequences = _add_operator_command(commands, "sequences", _pack_sequences)
    for tokenizer_subparser in (tokens, sequences):
        tokenizer_subparser.add_argument(
            "--tokenizer", default=queries.TOKENIZER_FILE, help="a .json or .model file"
        )
    sequences.add_argument("--length", type=int, default=queries.SEQUENCE_TOKENS)
    sequences.add_argument(
        "--end-id", type=int, required=True, help="id after each document"
    )

    _add_operator_command(commands, "licenses", _scan_licenses)
    languages = _add_operator_command(commands, "languages", _identify_languages)
    languages.add_argument(
        "--examples", required=True, help="table of lang and text to learn from"
    )
    neighbours = _add_operator_command(commands, "neighbours", _search_neighbours)
    neighbours.add_argument(
        "--queries", required=True, help="table of vec_id and embedding"
    )
    neighbours.add_argument("-k", type=int, default=20, help="neighbours per query")
    neighbours.add_argument("--recall", type=float, default=TARGET_RECALL)
    shards = commands.add("shards", _shard_documents)
    shards.add_argument("--max-bytes", type=int, default=queries.SHARD_BYTES)
    run_command(parser.parse_args(argv))


def _add_operator_command(
    commands: CommandRegistry, name: str, operator: Operator
) -> ArgumentParser:
    """Register a command that runs ``operator`` and writes the result to ``<output>/<name>``."""

    @wraps(operator)
    def run(spark: SparkSession, args: Namespace) -> None:
        write_result(
            operator(spark.read.parquet(args.source), args), f"{args.output}/{name}"
        )

    return commands.add(name, run)


def _score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents for toxicity."""
    lexicon = Lexicon()
    if args.labels:
        lexicon = fit_lexicon(docs, docs.sparkSession.read.parquet(args.labels))
    return (drop_toxic if args.remove else score_toxicity)(docs, lexicon)


def _find_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Group exact and near duplicates."""
    operator = drop_near_duplicates if args.remove else group_near_duplicates
    return operator(docs, NearDuplicateSettings(threshold=args.threshold))


def _find_repeated_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find passages that duplicate earlier text in the corpus."""
    return (remove_repeats if args.remove else find_repeats)(docs, args.min_bytes)


def _detect_contamination(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find documents contaminated with benchmark passages."""
    benchmark_df = docs.sparkSession.read.parquet(args.benchmark)
    operator = drop_contaminated if args.remove else find_leaks
    return operator(docs, benchmark_df, MatchSettings(error_rate=args.error_rate))


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(docs, read_tokenizer(args.tokenizer))


def _pack_sequences(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces_df = tokenize_into_pieces(
        docs, read_tokenizer(args.tokenizer), args.length, args.end_id
    )
    return assemble_sequences(pack(pieces_df, args.length))


def _scan_licenses(docs: DataFrame, _: Namespace) -> DataFrame:
    """Find licence statements."""
    return scan_licenses(docs)


def _identify_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Identify the language of each document."""
    return identify_languages(
        docs, fit_languages(docs.sparkSession.read.parquet(args.examples))
    )


def _search_neighbours(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find nearest neighbours in an embeddings table by maximum inner product."""
    queries_df = embeddings.sparkSession.read.parquet(args.queries)
    return nearest_neighbours(embeddings, queries_df, args.k, args.recall)


def _shard_documents(spark: SparkSession, args: Namespace) -> None:
    """Rewrite documents as shards of bounded size."""
    sharded_df = assign_shards(spark.read.parquet(args.source), args.max_bytes)
    write_shards(sharded_df, f"{args.output}/shards")
