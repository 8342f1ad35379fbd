"""Run one corpus operator from a Parquet table to a new folder, so that a scheduler can chain them."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgermark.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_model,
    quality,
    sharding,
    substring_dedup,
    warc,
)
from ledgermark.llm.pii import detector
from ledgermark.llm.pii.examples import generate_synthetic_examples
from ledgermark.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand. Existing output is never overwritten."""
    options = _build_parser().parse_args(argv)
    options.job(get_or_create_session().read.parquet(options.input), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m ledgermark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[DataFrame, Namespace], None]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_command("archive", _archive)
    add_arg = add_command("filter-quality", _filter_quality)
    add_arg(
        "--trusted",
        required=True,
        help="a Parquet table with the doc_id of documents known to be good",
    )
    add_arg(
        "--min-score",
        type=float,
        default=0.5,
        help="the lowest score to keep (default: %(default)s)",
    )
    add_command("drop-copies", _drop_exact_duplicates)
    add_arg = add_command("drop-near-copies", _drop_near_duplicates)
    add_arg(
        "--width", type=int, default=5, help="words per shingle (default: %(default)s)"
    )
    add_arg(
        "--similarity",
        type=float,
        default=0.8,
        help="the Jaccard similarity that links (default: %(default)s)",
    )
    add_arg = add_command("cut-repeats", _remove_duplicate_substrings)
    add_arg(
        "--min-bytes",
        type=int,
        default=50,
        help="the shortest repeat to cut (default: %(default)s)",
    )
    add_arg = add_command("decontaminate", _decontaminate)
    add_arg("--benchmark", required=True, help="a Parquet table of item_id and text")
    add_arg(
        "--edit-rate",
        type=float,
        default=decontamination.EDIT_RATE,
        help="edits per word (default: %(default)s)",
    )
    add_command("redact", _redact)
    add_arg = add_command("score", _score)
    add_arg(
        "--training",
        required=True,
        help="a Parquet table of the documents to learn from",
    )
    add_arg = add_command("tokenise", _tokenise)
    add_arg("--ranks", required=True, help="the path or URI of a .tiktoken rank file")
    add_arg = add_command("shard", _shard)
    add_arg("--shards", type=int, required=True, help="how many to write")
    add_arg(
        "--seed", type=int, default=0, help="chooses the shuffle (default: %(default)s)"
    )
    add_arg(
        "--key",
        nargs="+",
        default=["doc_id"],
        help="the columns that identify a row (default: doc_id)",
    )
    return parser


def _archive(pages: DataFrame, options: Namespace) -> None:
    """Write pages (page_id, url, html) as an indexed web archive."""
    warc.write_archive(pages, options.output)


def _filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that resemble the trusted ones among them."""
    model = quality.train_quality_model(
        docs, docs.sparkSession.read.parquet(options.trusted)
    )
    quality.drop_low_quality(docs, model, options.min_score).write.parquet(
        options.output
    )


def _drop_exact_duplicates(docs: DataFrame, options: Namespace) -> None:
    """Keep one of the documents that differ at most in white space."""
    exact_dedup.drop_exact_copies(docs).write.parquet(options.output)


def _drop_near_duplicates(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each group of near copies."""
    jaccard_join.drop_near_duplicates(
        docs, options.width, options.similarity
    ).write.parquet(options.output)


def _remove_duplicate_substrings(docs: DataFrame, options: Namespace) -> None:
    """Write the spans of each document that repeat an earlier one, and the bytes that remain."""
    substring_dedup.remove_repeats(docs, options.min_bytes).write.parquet(
        options.output
    )


def _decontaminate(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that contain no benchmark item."""
    benchmark_df = docs.sparkSession.read.parquet(options.benchmark)
    decontamination.drop_contaminated(
        docs, benchmark_df, options.edit_rate
    ).write.parquet(options.output)


def _redact(docs: DataFrame, options: Namespace) -> None:
    """Replace personal data and secrets by placeholders."""
    detector.redact(
        docs, detector.train_detector(generate_synthetic_examples())
    ).write.parquet(options.output)


def _score(docs: DataFrame, options: Namespace) -> None:
    """Write each document's log10 probability under a language model of the training documents."""
    model = language_model.train_language_model(
        docs.sparkSession.read.parquet(options.training)
    )
    language_model.score_texts(docs, model).write.parquet(options.output)


def _tokenise(docs: DataFrame, options: Namespace) -> None:
    """Write each document's token ids."""
    bpe.encode_texts(
        docs, bpe.load_tokenizer(docs.sparkSession, options.ranks)
    ).write.parquet(options.output)


def _shard(rows: DataFrame, options: Namespace) -> None:
    """Shuffle any table reproducibly into shards of equally many rows."""
    sharding.write_shards(
        sharding.assign_shards(rows, options.shards, options.seed, options.key),
        options.output,
    )
