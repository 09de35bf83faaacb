"""Command-line entry point for running a corpus job: `python -m perplake.llm --help`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from perplake.llm.corpus import result_of
from perplake.llm.decontamination import benchmark_contamination
from perplake.llm.language_id import document_languages
from perplake.llm.line_dedup import deduplicated_lines
from perplake.llm.packing import packed_pieces
from perplake.llm.perplexity import language_model_scores
from perplake.llm.prefix_trie import conversation_prefixes
from perplake.llm.quality import quality_verdicts
from perplake.llm.sharding import document_shards
from perplake.llm.simhash import simhash_classes
from perplake.llm.spelling import spelling_variants
from perplake.llm.substring_dedup import deduplicated_substrings
from perplake.llm.toxicity import toxicity_scores
from perplake.llm.warc import archived_pages
from perplake.session import build_session

JOBS = (
    archived_pages,
    toxicity_scores,
    quality_verdicts,
    deduplicated_lines,
    deduplicated_substrings,
    simhash_classes,
    benchmark_contamination,
    language_model_scores,
    packed_pieces,
    document_shards,
    document_languages,
    spelling_variants,
    conversation_prefixes,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m perplake.llm", description="Report on every row of a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the corpus's tables"
        )
        subparser.add_argument(
            "--save",
            required=True,
            metavar="URI",
            help="a new folder for the result, as Parquet",
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="the folder for the files that the job writes",
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    destination = options.pop("save")
    with result_of(
        partial(job, SparkSession.getActiveSession() or build_session(), **options)
    ) as result_df:
        result_df.write.parquet(destination)


if __name__ == "__main__":
    main()
