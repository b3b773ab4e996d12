"""Small document tables, made up for the tests: NULL and empty texts, repeats, ties and clashing extra columns."""

PHRASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
LONG = f"{PHRASE} eighteen nineteen twenty twentyone twentytwo twentythree"
TEXTS = {1: LONG, 2: f"before {LONG} behind", 3: LONG, 4: None, 5: "", 6: " \t\n", 7: "Ünï çødé 漢字 🙂" * 12,
         8: "x" * 5000, 9: "a b", 10: f"{PHRASE} 18 19 20 21", 11: "a b", 12: f"{LONG} {LONG}", 13: "Ünï çødé 漢字 🙂" * 11}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, size string, label int"


def documents(spark, texts=None):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 0, "x", None)
            for i, t in (TEXTS if texts is None else texts).items()]
    return spark.createDataFrame(rows, SCHEMA)
