"""Command-line interface. Each job reads a corpus folder and writes its output to a new folder."""

from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtlake.llm.chat import build_prefix_target_examples
from courtlake.llm.corpus import in_fold, read_table
from courtlake.llm.decontamination import drop_contaminated
from courtlake.llm.fertility import evaluate_quality
from courtlake.llm.jaccard_join import drop_near_duplicates
from courtlake.llm.language_id import identify_language, train_filters
from courtlake.llm.licenses import scan_licenses
from courtlake.llm.lm_scoring import score_documents
from courtlake.llm.packing import assemble_sequences, split_into_pieces, pack
from courtlake.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from courtlake.llm.substring_dedup import drop_repeated_passages
from courtlake.llm.token_store import write_token_store
from courtlake.llm.tokens import BpeEncoder, PieceEncoder, get_vocabulary_path
from courtlake.runtime import session_builder

# The id of `<|endoftext|>` in the byte-level vocabulary.
END_OF_TEXT_ID = 50256


@dataclass(frozen=True)
class _Jobs:
    spark: SparkSession
    corpus: str
    output: str
    tokenizers: str | None
    end_id: int

    def languages(self) -> None:
        """Identify each document's language with a model trained on the labeled documents."""
        self._write(identify_language(self._documents, train_filters(self._documents)))

    def near_duplicates(self) -> None:
        """Keep one document from each group of exact and near duplicates."""
        self._write(drop_near_duplicates(self._documents))

    def passages(self) -> None:
        """Remove duplicate passages, keeping the first occurrence in the corpus."""
        self._write(drop_repeated_passages(self._documents))

    def decontaminate(self) -> None:
        """Drop documents that overlap with the benchmark."""
        benchmark = read_table(self.spark, self.corpus, "benchmark")
        self._write(drop_contaminated(self._documents, benchmark))

    def quality(self) -> None:
        """Evaluate each document's quality using tokenization metrics."""
        piece_encoder = PieceEncoder(
            get_vocabulary_path(PIECE_VOCABULARY, self.tokenizers)
        )
        self._write(evaluate_quality(self._documents, piece_encoder, self._encoder))

    def licenses(self) -> None:
        """Annotate each document with the license names and notices it contains."""
        self._write(scan_licenses(self._documents))

    def score(self) -> None:
        """Score each document with a language model trained on 80% of the documents."""
        self._write(score_documents(self._documents, held_out=in_fold(1, 5)))

    def chat(self) -> None:
        """Build a fine-tuning example for each assistant turn."""
        self._write(
            build_prefix_target_examples(
                read_table(self.spark, self.corpus, "conversations")
            )
        )

    def pack(self) -> None:
        """Tokenize the documents and pack them into sequences."""
        pieces = split_into_pieces(self._documents, self._encoder, self.end_id)
        self._write(assemble_sequences(pack(pieces)))

    def store(self) -> None:
        """Tokenize the documents into an entropy-coded token store."""
        write_token_store(self._documents, self.output, self._encoder, self.end_id)

    @property
    def _documents(self) -> DataFrame:
        return read_table(self.spark, self.corpus, "documents")

    @property
    def _encoder(self) -> BpeEncoder:
        return BpeEncoder(get_vocabulary_path(BYTE_VOCABULARY, self.tokenizers))

    def _write(self, df: DataFrame) -> None:
        df.write.parquet(self.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, creating a session if needed."""
    parser = ArgumentParser(
        prog="courtlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, job in vars(_Jobs).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(name.replace("_", "-"), help=job.__doc__)
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "corpus", help="a folder with one <name>.parquet per table"
            )
            subparser.add_argument("output", help="a folder that doesn't exist yet")
            subparser.add_argument(
                "--tokenizers", help="the vocabularies; default: $TOKENIZER_DIR"
            )
            subparser.add_argument("--end-id", type=int, default=END_OF_TEXT_ID)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("courtlake.llm").getOrCreate()
    )
    args.job(_Jobs(spark, args.corpus, args.output, args.tokenizers, args.end_id))
