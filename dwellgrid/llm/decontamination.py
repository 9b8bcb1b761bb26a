"""Benchmark items inside documents, also when their numbers, names or units were changed.

Texts become templates: a number, a name (capitalised words in a row) and a unit
of measure each turn into a placeholder of their type, all other words are
lower-cased.  Windows of template words are hashed and looked up in the windows
of the benchmark.  Where a document holds enough windows of an item, the two
texts are lined up and the values in their placeholders compared: a changed
question replaces each value by one other value throughout, chance matches don't.

Everything is a DataFrame expression.  The windows of the benchmark are joined by
hash; the planner broadcasts them only if their table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellgrid.llm.tables import saved

NUMBER, NAME, UNIT = "0", "1", "2"
NUMBERS = r"[0-9]+(?:[.,:/-][0-9]+)*+"
WORD = r"[\p{L}\p{M}]"
_NAME = rf"(?<!{WORD})\p{{Lu}}\p{{Ll}}{WORD}*+"
NAMES = rf"{_NAME}(?:(?:\s++|-){_NAME})*+"
# Units wherever they stand.
UNITS = """
    kg mg km cm mm ml kwh mph kph usd eur gbp lb lbs oz
    second seconds minute minutes hour hours day days week weeks month months year years decade decades century centuries
    inch inches feet yard yards mile miles acre acres hectare hectares
    millimetre millimetres centimetre centimetres metre metres kilometre kilometres
    millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    gram grams kilogram kilograms kilo kilos ounce ounces pounds ton tons tonne tonnes
    millilitre millilitres litre litres milliliter milliliters liter liters gallon gallons pint pints quart quarts
    cent cents pence dollar dollars euro euros yen rupee rupees percent degrees watts kilowatts volts joules calories
    secondes heure heures jour jours semaine semaines mois années mètre mètres kilomètre kilomètres
    segundo segundos minuto minutos hora horas día días semana semanas meses año años metro metros kilómetro kilómetros
""".split()
# Units only directly after a number, as they have other meanings too.
SHORT_UNITS = "m g l s h t c f k w v j ft yd yds mi min mins sec secs hr hrs ms gb mb tb kb kw hz khz mhz ghz foot pound an ans".split()


def template_words(text: Column) -> Column:
    """Words of a whole text with typed placeholders."""
    marked = F.regexp_replace(text, NUMBERS, f" {NUMBER} ")
    marked = F.lower(F.regexp_replace(marked, NAMES, NAME))
    marked = F.regexp_replace(marked, rf"{NUMBER}[\x20°-]++(?:{'|'.join(SHORT_UNITS)})(?!{WORD})", f"{NUMBER} {UNIT}")
    words = F.filter(F.split(marked, r"[^\p{L}\p{M}012]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(w.isin(UNITS), UNIT).otherwise(w))


def template_values(text: Column) -> Column:
    """For each template word of a text what stands there, lower-cased and with single spaces."""
    found = F.regexp_extract_all(text, F.lit(f"{NUMBERS}|{NAMES}|{WORD}+"), F.lit(0))
    return F.transform(found, lambda v: F.lower(F.when(v.rlike(WORD), F.regexp_replace(v, r"[\s-]+", " ")).otherwise(v)))


def plain_words(text: Column) -> Column:
    """All words and numbers of a text, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"{NUMBERS}|{WORD}+"), F.lit(0)), F.lower)


def _windows(rows: DataFrame) -> DataFrame:
    """One row per window of ``length`` elements of the column ``words``, with its place ``at`` and ``hash``."""
    places = F.when(F.size("words") >= F.col("length"), F.sequence(F.lit(0), F.size("words") - F.col("length")))
    return rows.select("*", F.explode(places).alias("at")).withColumn("hash", F.xxhash64(F.slice("words", F.col("at") + 1, F.col("length"))))


def _lengths(rows: DataFrame) -> Column:
    """The distinct values of ``length``, as an array to explode; one row for each comes to the driver."""
    return F.array(*[F.lit(r.length) for r in rows.select("length").distinct().orderBy("length").collect()]).cast("array<int>")


def _plain(words: Column) -> Column:
    """Number of words that are no placeholders."""
    return F.size(F.filter(words, lambda w: ~w.isin(NUMBER, NAME, UNIT)))


def _exact_copies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold all words and numbers of an item in a row, in upper or lower case."""
    whole = items.select("item_id", plain_words(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    whole = saved(_windows(whole.where("length > 0")).select("item_id", "length", "hash"), "whole-items")
    words = texts.select("doc_id", plain_words(F.col("text")).alias("words"), F.explode(_lengths(whole)).alias("length"))
    return (_windows(words).select("doc_id", "hash").join(whole.select("item_id", "hash"), "hash")
            .select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).alias("changed")).distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8, literals: int = 2) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, share, changed.

    ``share`` is the part of the item's windows of ``width`` template words found
    in the document with consistent placeholders, ``changed`` the number of
    distinct values that differ.  Windows with fewer than ``literals`` plain words
    do not count.  An item without other windows is one window of its own length;
    if that has too few plain words too, only exact copies count.  Null texts,
    texts without words and rows without an id give no rows; repeated rows give
    the same row once.  Other columns are ignored.
    """
    item = ["item_id", "form"]
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    # Each item in two forms: as it is, and in lower case for documents without usual capitals.
    forms = (items.select("item_id", F.posexplode(F.array("text", F.lower("text"))).alias("form", "text"))
             .select("*", template_words(F.col("text")).alias("words"), template_values(F.col("text")).alias("values")))
    usable = F.when(F.size("words") >= width, F.exists(
        F.sequence(F.lit(0), F.size("words") - width), lambda at: _plain(F.slice("words", at + 1, F.lit(width))) >= literals))
    forms = saved(forms.withColumn("length", F.when(usable, width).otherwise(F.size("words"))).withColumn(
        "whole", ~F.coalesce(usable, F.lit(False))), "item-forms")
    windows = saved(_windows(forms.where("length > 0")).where(_plain(F.slice("words", F.col("at") + 1, F.col("length"))) >= literals)
                    .select(*item, "length", F.col("at").alias("item_at"), "hash", F.size("words").alias("item_size"),
                            F.slice("values", F.col("at") + 1, F.col("length")).alias("item_values")), "item-windows")
    lengths = F.explode(_lengths(windows)).alias("length")
    known = saved(windows.select("hash", *item).distinct(), "item-hashes")
    needed = known.groupBy(*item).agg(F.count("*").alias("total"))

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    words = texts.select("doc_id", template_words(F.col("text")).alias("words"), lengths)
    hits = (_windows(words).select("doc_id", "hash").join(known.select("hash").distinct(), "hash", "left_semi").distinct())
    likely = saved(hits.join(known, "hash").groupBy("doc_id", *item).agg(F.count("*").alias("n"))
                   .join(needed, item).where(F.col("n") >= share * F.col("total")).select("doc_id", *item, "total"),
                   "likely-items")

    again = (texts.join(likely.select("doc_id").distinct(), "doc_id", "left_semi")
             .select("doc_id", template_words(F.col("text")).alias("words"), template_values(F.col("text")).alias("values"), lengths))
    lined_up = (_windows(again)
                .select("doc_id", "hash", "at", F.slice("values", F.col("at") + 1, F.col("length")).alias("values"),
                        F.slice("words", F.col("at") + 1, F.col("length")).alias("words"))
                .join(windows.drop("length"), "hash").join(likely, ["doc_id", *item])
                .withColumn("shift", F.col("at") - F.col("item_at")))

    def value(k: Column) -> Column:
        """What stands in the document; a name at either end of the item may go on outside of it."""
        was, now, place = F.get("item_values", k), F.get("values", k), F.col("item_at") + k
        longer = (((place == 0) & now.endswith(F.concat(F.lit(" "), was)))
                  | ((place == F.col("item_size") - 1) & now.startswith(F.concat(was, F.lit(" ")))))
        return F.when(longer, was).otherwise(now)

    slots = F.filter(F.transform("words", lambda w, k: F.struct(w.alias("kind"), F.get("item_values", k).alias("was"), value(k).alias("now"))),
                     lambda s: s["kind"].isin(NUMBER, NAME, UNIT))
    # One group is one item in one place, so its arrays are no longer than the item.
    runs = (lined_up.withColumn("slots", slots).groupBy("doc_id", *item, "total", "shift")
            .agg(F.collect_set("hash").alias("hashes"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")))
    sources = F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(s["kind"], s["was"]))))
    changed = F.size(F.filter("slots", lambda s: s["was"] != s["now"]))
    found = (runs.where(F.size("slots") - sources <= (1 - share) * F.size("slots"))
             .select("doc_id", *item, "total", changed.alias("changed"), F.explode("hashes").alias("hash"))
             .groupBy("doc_id", *item, "total").agg(F.count_distinct("hash").alias("n"), F.max("changed").alias("changed")))
    part = F.col("n") / F.col("total")
    found = found.where(part >= share).select("doc_id", "item_id", part.alias("share"), "changed")
    short = forms.where("whole").select("item_id").distinct()
    if not short.isEmpty():
        found = found.unionByName(_exact_copies(texts, items.join(short, "item_id", "left_semi")))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed").cast("long").alias("changed"))
