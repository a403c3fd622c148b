"""Finding benchmark questions in a corpus, also where their numbers or names were changed.

Texts are brought into template form: numbers, units after numbers and names
become typed placeholders. Windows of template words are joined by hash. A
document leaks an item when it holds enough of the item's windows, or a long
piece of it, and its
slots are filled consistently: equal values of the item stand for equal values
of the document, and different names for different names. Different numbers may
become equal, as small numbers often do. The words for that check come along
with the windows found, so that whole texts stay where they are.

Items that are too short for a window, or are mostly numbers and names, are
looked up word by word as a whole.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.llm.text import text_key, words
from voxframe.session import run_folder

WINDOW = 8
MIN_SHARE = 0.5
#: So many words of an item in one piece are a leak, however long the item is.
LONG_EXCERPT = 20
#: Benchmarks with more windows than this are joined by a shuffle instead of a broadcast (about 90 bytes each).
MAX_BROADCAST_WINDOWS = 2_000_000

#: Placeholders come from the private use area, so that no text holds them by chance.
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "kmh", "mph", "w", "kw", "v",
         "usd", "eur", "gbp", "dollars", "euros", "cents", "percent", "meters", "metres", "miles", "feet", "inches",
         "hours", "minutes", "seconds", "days", "weeks", "months", "years", "grams", "kilograms", "pounds", "liters")

#: Words that start sentences without being names. Any other capitalised word may be one.
OPENERS = ("A", "After", "All", "An", "And", "Are", "As", "At", "Before", "But", "By", "Calculate", "Can", "Compute", "Did",
           "Do", "Does", "During", "Each", "Every", "Find", "For", "From", "Given", "Has", "Have", "He", "Her", "His", "How",
           "If", "In", "Is", "It", "Its", "Let", "No", "Now", "Of", "On", "One", "Or", "She", "So", "Some", "Suppose", "That",
           "The", "Their", "Then", "There", "These", "They", "This", "Those", "To", "Was", "We", "Were", "What", "When",
           "Where", "Which", "While", "Who", "Whose", "Why", "With", "You", "Your")
_NAME = f"(?=\\p{{Lu}})(?<![\\p{{L}}\\p{{N}}])(?!(?:{'|'.join(OPENERS)})(?!\\p{{L}}))\\p{{Lu}}\\p{{L}}*\\p{{Ll}}"

#: A number with the signs that tie it to a word behind it, and the seam between a word and a number behind it.
_TIED = ("(?=[0-9])(?<![\\p{L}\\p{N}])([0-9][0-9.,:/]*+)[^\\p{L}\\p{N}\\s]*+(?=\\p{L})"
         "|(?=[-\\p{Sc}])(?<=[\\p{L}\\p{N}])(?:-(?=\\p{Sc}?[0-9])|(?=\\p{Sc}[0-9]))")
_EDGE = "(?<![^\\s])[^\\p{L}\\p{N}\\s-]+(?=[\\p{L}\\p{N}-])" \
        "|(?<=[\\p{L}\\p{N}-])[^\\p{L}\\p{N}\\s-]+(?![^\\s])"


def untied(text: Column) -> Column:
    """The text with numbers as words of their own, apart from units, currencies and hyphens."""
    return F.regexp_replace(text, _TIED, "$1 ")


def template(text: Column) -> Column:
    """An untied text in template form, lower-cased, with the same number of words.

    What becomes a name depends on the word alone, not on the text around it,
    so a question has the same form wherever it stands.
    """
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, _NAME, NAME), _EDGE, ""))
    numbered = F.regexp_replace(plain, "(?<![^\\s])-?[0-9][0-9.,:/]*(?![^\\s])", NUMBER)
    return F.regexp_replace(numbered, f"(?<={NUMBER}\\s)({'|'.join(UNITS)})(?![^\\s])", UNIT)


def _plain_words(text: Column) -> Column:
    return words(F.lower(F.regexp_replace(text, _EDGE, "")))


def _is_slot(word: Column) -> Column:
    return word.isin(NAME, NUMBER, UNIT)


def _windows(text_words: str, window: int | Column) -> Column:
    n, window = F.size(text_words), F.lit(window) if isinstance(window, int) else window
    return F.when(n >= window, F.transform(F.sequence(F.lit(1), n - window + 1),
                                           lambda i: F.xxhash64(F.slice(text_words, i, window))))


def _with_words(docs: DataFrame) -> DataFrame:
    """``doc_text`` replaced by its words, in template form (``doc_words``) and as they are (``doc_raw``)."""
    return (docs.withColumn("doc_text", untied(F.col("doc_text")))
            .withColumns({"doc_words": words(template(F.col("doc_text"))), "doc_raw": words(F.col("doc_text"))}).drop("doc_text"))


def _longest_piece(at: Column, window: int) -> Column:
    """Words in the longest piece that windows next to each other cover, from structs (nth, item_at)."""
    def extend(piece: Column, x: Column) -> Column:
        start = F.when(x["nth"] == piece["nth"] + 1, piece["start"]).otherwise(x["item_at"])
        return F.struct(x["nth"].alias("nth"), start.alias("start"),
                        F.greatest(piece["longest"], x["item_at"] - start + window).alias("longest"))

    none = F.struct(F.lit(-2).alias("nth"), F.lit(0).alias("start"), F.lit(0).alias("longest"))
    return F.aggregate(F.array_sort(at), none, extend, lambda piece: piece["longest"])


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents (``doc``, ``text``) that hold all words of an item in a row, unchanged."""
    wanted = (items.select("item_id", _plain_words(F.col("item_text")).alias("item_words"))
              .select("item_id", F.size("item_words").alias("n"), F.xxhash64("item_words").alias("h")).where("n > 0"))
    sizes = [row["n"] for row in wanted.select("n").distinct().collect()]
    runs = F.flatten(F.array_compact(F.transform(F.array(*map(F.lit, sizes)).cast("array<int>"),
                                                 lambda n: _windows("doc_words", n))))
    held = docs.select("doc", _plain_words(F.col("text")).alias("doc_words")).select("doc", F.explode(runs).alias("h"))
    return (held.join(wanted, "h").select("doc", "item_id").distinct()
            .select("doc", "item_id", F.lit(1.0).alias("window_share"), F.lit(0).alias("changed_slots")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_cols: list[str], text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
               min_share: float = MIN_SHARE, long_excerpt: int = LONG_EXCERPT) -> DataFrame:
    """One row per document and benchmark item it leaks.

    Columns: ``id_cols``, ``item_id``, ``window_share`` (share of the item's
    windows found) and ``changed_slots`` (distinct slot values that differ).
    Windows made of placeholders by more than half identify nothing and are
    left out; items without any other window are found where they stand
    unchanged. An item that a document holds in several pieces is reported if the slots of any
    piece agree. Null texts leak nothing; repeated rows are reported once, null ids
    like any other; repeated items are reported by their ids.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "benchmark_leaks")
    # Texts in small or in capital letters only have no names, so each item also has a form without them.
    forms = F.array_distinct(F.array(template(F.col("item_text")), template(F.lower("item_text"))))
    items = (benchmark.where(F.col(item_text_col).isNotNull() & F.col(item_col).isNotNull())
             .select(F.col(item_col).alias("item_id"), untied(F.col(item_text_col)).alias("item_text")).distinct()
             .select("item_id", "item_text", F.explode(forms).alias("form"))
             .select("item_id", F.xxhash64("item_text", "form").alias("form"), "item_text", words(F.col("form")).alias("item_words"),
                     words(template(F.col("item_text"))).alias("named")))
    lost_names = F.filter(F.transform("named", lambda w, i: F.when((w == NAME) & (F.get("item_words", i) != NAME), i)),
                          lambda i: i.isNotNull())
    items = items.withColumn("lost_names", lost_names).drop("named")
    telling = F.filter(F.transform(_windows("item_words", window), lambda h, i: F.struct(i.alias("item_at"), h.alias("h"))),
                       lambda w: F.size(F.filter(F.slice("item_words", w["item_at"] + 1, F.lit(window)), _is_slot))
                       <= window // 2)
    items = items.withColumn("windows", F.coalesce(telling, F.array().cast("array<struct<item_at:int,h:bigint>>")))
    places = items.select("item_id", "form", "windows", F.size("item_words").alias("item_size"),
                          F.posexplode("windows").alias("nth", "w")).select(
        "w.h", "item_id", "form", "w.item_at", "nth", "item_size", F.get("windows", F.col("nth") - 1).alias("before"))
    totals = places.groupBy("item_id", "form").agg(F.count_distinct("item_at").alias("n_windows"))
    is_small = places.count() <= MAX_BROADCAST_WINDOWS
    if is_small:
        places = F.broadcast(places)

    key = F.struct(*id_cols).alias("doc")
    texts = docs.select(key, F.col(text_col).alias("doc_text")).where("doc_text is not null")
    windowed = _with_words(texts).withColumn("doc_windows", _windows("doc_words", window))
    # The first window of each run brings the words beside the item. Windows that are shuffled themselves bring none.
    start = F.greatest("shift", F.lit(0)) + 1
    beside = F.struct(*[F.array_join(F.slice(c, start, F.col("item_size")), " ").alias(c) for c in ("doc_words", "doc_raw")])
    goes_on = F.get("doc_windows", F.col("shift") + F.col("before.item_at")) == F.col("before.h")
    excerpt = F.when(~F.coalesce(goes_on, F.lit(False)), beside) if is_small \
        else F.lit(None).cast("struct<doc_words:string,doc_raw:string>")
    # The outer form spares a filter on the number of windows, for which Spark would compute them again.
    found = (windowed.select(*(windowed.columns if is_small else ["doc"]), F.posexplode_outer("doc_windows").alias("doc_at", "h"))
             .join(places, "h")
             .withColumn("shift", F.col("doc_at") - F.col("item_at"))
             .select("doc", "item_id", "form", "shift", "nth", "item_at", excerpt.alias("excerpt"))
             .groupBy("doc", "item_id", "form", "shift")
             .agg(F.collect_set(F.struct("nth", "item_at")).alias("at"), F.first("excerpt", ignorenulls=True).alias("excerpt"))
             .withColumn("piece", F.struct(_longest_piece(F.col("at"), window).alias("longest"), F.size("at").alias("n"), "shift",
                                           F.array_min("at.item_at").alias("first"),
                                           (F.array_max("at.item_at") + window).alias("end"), "excerpt"))
             .groupBy("doc", "item_id", "form")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("at.item_at")))).alias("n_found"),
                  F.collect_list("piece").alias("pieces"))
             .withColumn("best", F.array_max("pieces"))
             .join(totals, ["item_id", "form"])
             .withColumn("window_share", F.col("n_found") / F.col("n_windows"))
             .where((F.col("window_share") >= min_share) | (F.col("best.longest") >= long_excerpt)))
    # A document may hold an item as it is and changed: each piece that is a leak by itself is checked.
    alone = F.filter("pieces", lambda p: (p["longest"] >= long_excerpt) | (p["n"] >= min_share * F.col("n_windows"))
                     | (p == F.col("best")))
    (found.select("doc", "item_id", "form", "window_share", F.explode(alone).alias("piece"))
     .select("doc", "item_id", "form", "window_share", "piece.shift", "piece.first", "piece.end", "piece.excerpt")
     .write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")

    whole = items.where(F.size("windows") == 0).select("item_id", "item_text").distinct()
    aligned = (found.where("excerpt is not null").withColumn("shift", F.least("shift", F.lit(0)))
               .withColumns({c: words(F.col(f"excerpt.{c}")) for c in ("doc_words", "doc_raw")}).drop("excerpt"))
    # An item is held against every text of an id, so ids with several texts need all of them.
    key_of_text = text_key(F.col("doc_text"))
    several = texts.groupBy("doc").agg((F.min(key_of_text) != F.max(key_of_text)).alias("differ")).where("differ")
    (found.join(several, "doc", "left_semi") if is_small else found).drop("excerpt").write.parquet(f"{folder}/looked_up")
    looked_up = spark.read.parquet(f"{folder}/looked_up")
    if not looked_up.isEmpty():
        aligned = aligned.unionByName(looked_up.join(_with_words(texts.join(looked_up, "doc", "left_semi")), "doc"))
    # Written, so that the words are split once.
    (aligned.join(items.drop("windows"), ["item_id", "form"])
     .select("doc", "item_id", "window_share", "shift", "first", "end", "item_words", "lost_names",
             words(F.col("item_text")).alias("item_raw"), "doc_words", "doc_raw")
     .write.parquet(f"{folder}/aligned"))
    # Where a text does have names, only the form with names tells whether they are consistent.
    aligned = spark.read.parquet(f"{folder}/aligned").where(
        ~F.exists("lost_names", lambda i: F.coalesce(F.get("doc_words", i + F.col("shift")) == NAME, F.lit(False))))

    def value(word: Column) -> Column:
        return F.lower(F.regexp_replace(word, "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$", ""))

    pairs = F.filter(
        F.transform("item_words", lambda w, i: F.when(
            _is_slot(w) & (i >= F.col("first")) & (i < F.col("end")) & (w == F.get("doc_words", i + F.col("shift"))),
            F.struct(w.alias("kind"), value(F.get("item_raw", i)).alias("ours"),
                     value(F.get("doc_raw", i + F.col("shift"))).alias("theirs")))),
        lambda p: p.isNotNull())
    checked = aligned.select("doc", "item_id", "window_share", F.array_distinct(pairs).alias("pairs"))
    names = F.filter("pairs", lambda p: p["kind"] == NAME)
    consistent = checked.where(
        (F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: F.struct(p["kind"], p["ours"])))))
        & (F.size(names) == F.size(F.array_distinct(F.transform(names, lambda p: p["theirs"])))))
    slots = consistent.select("doc", "item_id", "window_share",
                              F.size(F.filter("pairs", lambda p: p["ours"] != p["theirs"])).alias("changed_slots"))
    leaks = slots
    if not whole.isEmpty():
        leaks = leaks.unionByName(_whole_items(docs.select(key, F.col(text_col).alias("text")).where("text is not null"), whole))
    return (leaks.groupBy("doc", "item_id")
            .agg(F.max("window_share").alias("window_share"), F.max("changed_slots").alias("changed_slots"))
            .select("doc.*", "item_id", "window_share", "changed_slots"))
