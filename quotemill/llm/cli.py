"""Apply a corpus operator to INPUT and write the result to the new directory OUTPUT. Tables are Parquet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quotemill.cli import Option, option
from quotemill.llm import (
    near_duplicates,
    packing,
    page_archive,
    quality,
    repeats,
    search,
    sentence_pieces,
    sharding,
    threads,
    toxicity,
    warc,
)
from quotemill.llm.similar_pairs import Similarity
from quotemill.session import open_session

# A job returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[Namespace], DataFrame | None]

parser = ArgumentParser(prog="quotemill.llm", description=__doc__)
_commands = parser.add_subparsers(metavar="COMMAND", required=True)

LABELS_OPTION = option(
    "--labels", "table (doc_id, toxic) that covers some of the documents", required=True
)
PIECE_MODEL_OPTION = option("--model", "SentencePiece model file", required=True)


def command(*options: Option) -> Callable[[Job], Job]:
    """Register a job as a subcommand named after the function, with its docstring as the help text."""

    def register(job: Job) -> Job:
        subparser = _commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(job=job)
        return job

    return register


@command(
    option("--min-words", "fewest words of a document that stays", type=int, default=50)
)
def drop_low_quality(args: Namespace) -> DataFrame:
    """Keep the documents (doc_id, text, ...) that pass a weighted vote of the quality rules."""
    return quality.drop_low_quality(_read_table(args.input), min_words=args.min_words)


@command(LABELS_OPTION)
def drop_toxic(args: Namespace) -> DataFrame:
    """Train a model on the labelled documents and drop the documents it classifies as toxic."""
    documents = _read_table(args.input)
    return toxicity.drop_toxic(
        documents, toxicity.train_toxicity(documents, _read_table(args.labels))
    )


@command(LABELS_OPTION)
def offending_sentences(args: Namespace) -> DataFrame:
    """Train a model on the labelled documents and list the sentences that would cause a document to be dropped."""
    documents = _read_table(args.input)
    return toxicity.offending_sentences(
        documents, toxicity.train_toxicity(documents, _read_table(args.labels))
    )


@command(
    option(
        "--shingle-words",
        "words in a shingle",
        type=int,
        default=Similarity.shingle_words,
    ),
    option(
        "--threshold",
        "least Jaccard similarity of near copies",
        type=float,
        default=Similarity.threshold,
    ),
)
def drop_near_duplicates(args: Namespace) -> DataFrame:
    """Keep the document with the lowest doc_id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(
        _read_table(args.input), Similarity(args.shingle_words, args.threshold)
    )


@command(
    option(
        "--window", "fewest bytes of a passage that is cut out", type=int, default=50
    )
)
def strip_repeats(args: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a lower doc_id."""
    return repeats.strip_repeats(_read_table(args.input), window=args.window)


@command(PIECE_MODEL_OPTION)
def encode(args: Namespace) -> DataFrame:
    """Encode documents as (doc_id, ids) with a SentencePiece model."""
    return sentence_pieces.encode_pieces(_read_table(args.input), args.model)


@command(PIECE_MODEL_OPTION)
def decode(args: Namespace) -> DataFrame:
    """Decode (doc_id, ids) back into (doc_id, text)."""
    return sentence_pieces.decode_pieces(_read_table(args.input), args.model)


@command(
    option("--tokenizer", "JSON file of the tokenizers library", required=True),
    option("--length", "tokens in a sequence", type=int, default=1024),
    option(
        "--end-id",
        "token that ends a document and pads a sequence (default: 0)",
        type=int,
        default=0,
    ),
)
def pack(args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into padded training sequences."""
    chunks = packing.pack_documents(
        _read_table(args.input), args.tokenizer, args.length, args.end_id
    )
    return packing.assemble_sequences(chunks, args.length, args.end_id)


@command(
    option("--shards", "number of shards", type=int, required=True),
    option(
        "--maps",
        "folder of the slot map's versions; name the same one again to move few documents",
        required=True,
    ),
)
def shard(args: Namespace) -> None:
    """Write documents to shards of roughly equal byte size and save the next version of the slot map."""
    documents = _read_table(args.input)
    slot_map = sharding.rebalance(
        documents, sharding.SlotMapStore(open_session(), args.maps), args.shards
    )
    sharding.write_shards(documents, slot_map, args.output)


@command(
    option(
        "--min-revisit-bytes",
        "smaller payloads are stored every time (default: 0)",
        type=int,
        default=0,
    )
)
def archive_pages(args: Namespace) -> None:
    """Write pages (page_id, url, html) as WARC archives, with revisit records for duplicate payloads."""
    page_archive.archive_pages(
        _read_table(args.input), args.output, args.min_revisit_bytes
    )


@command(
    option("--chunk-bytes", "most payload in a row", type=int, default=warc.CHUNK_BYTES)
)
def read_archives(args: Namespace) -> DataFrame:
    """Read a directory of WARC archives into a table of chunks with running digests."""
    return warc.read_chunks(open_session(), args.input, args.chunk_bytes)


@command(
    option(
        "--queries",
        "table (vec_id, embedding) to search for; a query never matches its own id",
        required=True,
    ),
    option("--top", "matches for each query", type=int, default=5),
)
def top_matches(args: Namespace) -> DataFrame:
    """Run an exact top-k inner product search per query over (vec_id, embedding) rows quantized to steps of 1/256."""
    vectors, queries = (
        search.quantize(_read_table(path)) for path in (args.input, args.queries)
    )
    return search.search_top_k(search.build_index(vectors), queries, args.top)


@command()
def format_chats(args: Namespace) -> DataFrame:
    """Link messages (message_id, sent_at, role, text) into threads by quoted text and write them as chats."""
    return threads.format_chats(threads.link_replies(_read_table(args.input)))


def main(argv: Sequence[str] | None = None) -> None:
    args = parser.parse_args(argv)
    if (result := args.job(args)) is not None:
        result.write.parquet(args.output)


def _read_table(path: str) -> DataFrame:
    return open_session().read.parquet(path)
