"""Character vocabularies: fitted from train sentences, or a model's token table.

A vocabulary is bounded by the number of distinct characters (or a model's
output size), so its lookup structures are built with a grouped
``collect_list`` and joined to the large side by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.config import BOS_EOS_TOKENS, FITTED_SPECIALS, PAD_TOKENS, UNK_TOKENS, WORD_DELIMITER
from voxframe.functions.arrays import chars


def character_counts(sentences: DataFrame, text_col: str = "sentence") -> DataFrame:
    """``(token, occurrences)`` of every code point in non-null sentences.

    ``explode`` feeds a partial hash aggregate in the same stage, so only one
    row per distinct character and task is shuffled.
    """
    return (sentences.where(F.col(text_col).isNotNull())
            .select(F.explode(chars(F.col(text_col))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def distinct_characters(sentences: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Characters as written, plus a space once two or more sentences are joined.

    ``occurrences`` counts each character inside the sentences themselves.
    """
    counts = character_counts(sentences, text_col)
    n_sentences = sentences.where(F.col(text_col).isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    space = (n_sentences.where(F.col("n") >= 2)
             .select(F.lit(" ").alias("token"), F.lit(0).cast("long").alias("occurrences")))
    return (counts.unionByName(space).groupBy("token")
            .agg(F.sum("occurrences").cast("long").alias("occurrences")))


def fit_vocabulary(sentences: DataFrame, text_col: str = "sentence") -> DataFrame:
    """``(token, id)``: characters by code point, then ``|``, ``[UNK]``, ``[PAD]``.

    The space is always a character and ``|`` never is, so ids are dense and
    unique whatever the text holds. The ranking window sees one row per
    distinct character.
    """
    found = (sentences.where(F.col(text_col).isNotNull())
             .select(F.explode(chars(F.col(text_col))).alias("token")).distinct())
    alphabet = (found.unionByName(sentences.sparkSession.range(1).select(F.lit(" ").alias("token")))
                .distinct().where(F.col("token") != WORD_DELIMITER)
                .withColumn("_rank", F.lit(0)))
    specials = sentences.sparkSession.createDataFrame(
        [(t, i + 1) for i, t in enumerate(FITTED_SPECIALS)], "token string, _rank int")
    # UTF-8 byte order of single characters is code point order.
    w = Window.orderBy("_rank", "token")
    return (alphabet.unionByName(specials)
            .select("token", (F.row_number().over(w) - 1).cast("int").alias("id")))


def vocabulary_info(tokens: DataFrame, name_col: str = "vocab_name", token_col: str = "token",
                    id_col: str = "token_id") -> DataFrame:
    """One row per vocabulary with its lookup structures.

    ``tokens`` (indexed by id; ids are dense from 0), ``token_ids`` (map from
    token to id), the pad/blank, unknown, delimiter, BOS and EOS ids, the
    unknown token's text, and ``upper`` (letters are upper case only).
    """
    t, i = F.col(token_col), F.col(id_col)

    def id_of(options):
        return F.max(F.when(t.isin(list(options)), i)).cast("int")

    return (tokens.groupBy(name_col).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(i.alias("id"), t.alias("token")))),
                    lambda x: x["token"]).alias("tokens"),
        F.map_from_entries(F.collect_list(F.struct(t, i.cast("int")))).alias("token_ids"),
        id_of(PAD_TOKENS).alias("pad_id"),
        id_of(UNK_TOKENS).alias("unk_id"),
        F.max(F.when(t.isin(list(UNK_TOKENS)), t)).alias("unk_text"),
        id_of([WORD_DELIMITER]).alias("delim_id"),
        id_of(BOS_EOS_TOKENS[:1]).alias("bos_id"),
        id_of(BOS_EOS_TOKENS[1:]).alias("eos_id"),
        F.count(F.lit(1)).alias("size"),
        (F.max(t.rlike("^[A-Z]$").cast("int")) - F.max(t.rlike("^[a-z]$").cast("int")) > 0).alias("upper"),
    ))


def fitted_vocabulary_info(pairs: DataFrame, name: str = "fitted") -> DataFrame:
    """:func:`vocabulary_info` of a ``(token, id)`` table such as :func:`fit_vocabulary`'s."""
    return vocabulary_info(pairs.select(F.lit(name).alias("vocab_name"), "token",
                                        F.col("id").alias("token_id")))


def is_special(token) -> F.Column:
    return token.isin([WORD_DELIMITER, *UNK_TOKENS, *PAD_TOKENS, *BOS_EOS_TOKENS])


def as_scalar(info: DataFrame) -> F.Column:
    """A one-row vocabulary table as a struct value for any expression.

    Spark plans it as a scalar subquery: the row is computed once and
    inlined, with no join against the large side.
    """
    return info.select(F.struct(*[F.col(c) for c in info.columns]).alias("v")).scalar()


def with_vocabulary(rows: DataFrame, info: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """``rows`` with the lookup fields of a one-vocabulary table as columns.

    The vocabulary (one row, bounded by an alphabet) becomes a scalar
    subquery, so no join or cross product is planned against ``rows``; more
    than one row fails the job instead of multiplying rows.
    """
    fields = fields or [c for c in info.columns if c != "vocab_name"]
    v = as_scalar(info.select(*fields))
    kept = [c for c in rows.columns if c not in fields]
    return rows.withColumn("_vocab", v).select(*kept, *[F.col("_vocab")[f].alias(f) for f in fields])
