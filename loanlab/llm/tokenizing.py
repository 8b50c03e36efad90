"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle.

Rows are processed independently and keep their other columns, so duplicate rows and null ids need no special handling.
Texts are never truncated. Null or empty texts produce no token ids, and null or empty id arrays decode to an empty
string. Output columns overwrite existing columns of the same name, and empty input gives empty output.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.llm.batches import with_computed
from loanlab.llm.corpus import text_or_empty
from loanlab.llm.pieces import PieceModel


def _decode_all(model: PieceModel, token_ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [model.decode(row.values.to_numpy()) for row in token_ids], pa.string()
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column. If ``round_trip`` is set, also add the ``decoded`` text in the same pass."""

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        token_ids = model.encode(texts)
        columns = {"token_ids": token_ids} | (
            {"decoded": _decode_all(model, token_ids)} if round_trip else {}
        )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_computed(docs, text_or_empty(text_col), schema, encode_batch)


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token id arrays into a ``decoded`` column. Null elements are skipped; unknown ids raise an error."""

    def decode_batch(token_ids: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays([_decode_all(model, token_ids)], ["decoded"])

    return with_computed(
        df,
        F.coalesce(F.array_compact(ids_col), F.array()),
        "decoded string",
        decode_batch,
    )
