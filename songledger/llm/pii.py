"""Replacement of personal data by surrogates of the same kind and form.

E-mail addresses, telephone, card and social security numbers, network
addresses and names after a form of address are found by pattern.  Equal
entities get equal surrogates everywhere, different ones different ones:

* numbers pass through a keyed permutation of all numbers with as many
  digits, so they can't collide, and keep their punctuation;
* names and addresses are spelled from a keyed hash.  A name keeps its part
  (given or family name), the gender of its form of address and its script.
  Its words get the same surrogates wherever else they stand in the text,
  with or without a form of address.
  All spellings are checked for collisions, and of colliding entities all but
  the first get a longer spelling.

Only texts with such a collision wait for a join; all others are rewritten
where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from songledger.llm.storage import stored
from songledger.operators.tables import with_computed

#: Forms of address by gender; the capitalised words after them are a name.
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Г-жа")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н")
#: Words within a name that name nobody and stay.
PARTICLES = ("van", "von", "vom", "zu", "zum", "zur", "de", "del", "della", "dem", "den", "der", "des", "di", "da", "do", "dos", "das", "du",
             "la", "las", "le", "les", "los", "el", "al", "bin", "ibn", "ten", "ter", "y")
TITLES = ("Dr", "Prof", "Professor", "Doktor")
#: Nobody has more names than this; what follows is a list of other things.
MOST_NAMES = 15
INITIALS = "".join(sorted({w[0] for w in FEMALE + MALE}))
CONSONANTS, VOWELS = "bdfgklmnprstvzhj", "aeiouaeiouaeioua"
_LATIN, _CYRILLIC = "bdfgklmnprstvzhjaeiou", "бдфгклмнпрствзхжаеиоу"

# Repeated groups are possessive or bounded: the JVM matches any other by
# recursion, and a long text would overflow its stack.
_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
_IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
_CARD = r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}(?:[ -]?[0-9]{4}){2}(?![0-9])"
# Telephone numbers of fixed form come first, since only they show where they
# end: North American, then French ones.  Others are a + or 0 and 8 to 15
# digits in groups of any size.  They end before a separator that another such
# number follows, and aren't decimals, dates or parts of hexadecimal strings.
_SPACE = r"[ \x{A0}\x{202F}]"
_GAP = r"[ \x{A0}\x{202F}./-]"
_ANY_GAP = rf"(?:{_GAP}?[()]{_GAP}?|{_GAP})?"
_PHONE = "|".join((
    r"\+1[ .-]?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    rf"(?:(?<![0-9A-Za-z])0|\+33{_GAP}?(?:\(0\){_GAP}?)?)[1-9](?:{_GAP}[0-9]{{2}}){{4}}(?![0-9])",
    rf"(?:\+|(?<![0-9A-Za-z])(?<![0-9][.,:])(?![0-9]{{2}}[./-][0-9]{{2}}[./-](?:19|20)[0-9]{{2}}(?![0-9]))0(?=[0-9)]|{_SPACE}8[0-9]{{2}}))"
    rf"(?:{_ANY_GAP}[0-9]){{8}}(?:(?!{_GAP}0(?:{_ANY_GAP}[0-9]){{8}}){_ANY_GAP}[0-9]){{0,7}}(?![0-9A-Fa-f])",
    r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"))
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_FORM = "|".join(FEMALE + MALE)
# One word of a name, without a possessive 's, or initials.
_WORD = rf"(?!(?:{_FORM})(?!\p{{L}}))(?:(?:[dl]['’]|[ae]l-)?\p{{Lu}}(?:(?:['’-](?!s(?!\p{{L}})))?[\p{{L}}\p{{M}}])++|(?:\p{{Lu}}\.-?)++)"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,3}}"
# An article right after the form of address leads to an office, not a name.
_NAME = (rf"(?<!\p{{L}})(?=[{INITIALS}])(?:{_FORM})\.? (?:(?:{'|'.join(TITLES)})\.? ){{0,5}}(?!(?:l[aeo]s?|el) )"
         rf"{_PARTICLES}{_WORD}(?: {_PARTICLES}{_WORD}){{0,{MOST_NAMES - 1}}}+")
_KEPT = rf"^(?:{'|'.join(PARTICLES)}|(?:{'|'.join(TITLES)})\.?)$"
PATTERN = "|".join(f"(?:{p})" for p in (_EMAIL, _IP, _CARD.replace("([ -]?)", "[ -]?"), _SSN, _PHONE, _NAME))

#: What any entity has: an at sign, digits close together or a form of address.
_HINT = rf"[0-9][^0-9\p{{L}}]{{0,2}}[0-9]|[{INITIALS}](?:{'|'.join(w[1:] for w in FEMALE + MALE)})\.? \p{{L}}"


def entities(text: Column) -> Column:
    """All personal data of a text in order; the long pattern is tried only
    on texts that pass a short one."""
    hint = text.contains("@") | text.rlike(_HINT)
    return F.when(hint, F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _spell(key: Column, secret: str, syllables: int = 5) -> Column:
    """A pronounceable word for a key: a hash spelled in syllables."""
    digest = F.sha2(F.concat(F.lit(secret), F.lit("\0"), key), 256)
    letter = lambda at, letters: F.translate(F.substring(digest, at, 1), "0123456789abcdef", letters)
    return F.concat(*[letter(2 * i + k, letters) for i in range(syllables) for k, letters in ((1, CONSONANTS), (2, VOWELS))])


def _permuted(digits: Column, secret: str, base: int = 10) -> Column:
    """A keyed permutation of the digit strings of each length (a Feistel
    network over their two halves)."""
    left = F.floor(F.length(digits) / 2).cast("int")
    size = lambda n: F.pow(F.lit(float(base)), n).cast("long")
    noise = lambda half, i: F.xxhash64(F.lit(secret), F.length(digits), half, i)
    start = F.struct(F.substring(digits, F.lit(1), left).cast("long").alias("l"), F.substring(digits, left + 1, F.length(digits)).cast("long").alias("r"))
    step = lambda a, i: F.struct(
        F.when(i % 2 == 0, a["l"]).otherwise(F.pmod(a["l"] + F.pmod(noise(a["r"], i), size(left)), size(left))).alias("l"),
        F.when(i % 2 == 1, a["r"]).otherwise(F.pmod(a["r"] + F.pmod(noise(a["l"], i), size(F.length(digits) - left)), size(F.length(digits) - left))).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), start, step,
                       lambda a: F.concat(F.lpad(a["l"].cast("string"), left, "0"), F.lpad(a["r"].cast("string"), F.length(digits) - left, "0")))


def _number(entity: Column, secret: str) -> Column:
    """The entity with other digits; a country code stays."""
    code = F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[^0-9])", 0)
    rest = F.substring(entity, F.length(code) + 1, F.length(entity))
    digits = _permuted(F.regexp_replace(rest, "[^0-9]", ""), secret)
    filled = F.aggregate(F.split(rest, ""), F.struct(F.lit("").alias("text"), digits.alias("left")),
                         lambda a, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(a["text"], F.substring(a["left"], 1, 1)).alias("text"), F.substring(a["left"], F.lit(2), F.length(a["left"])).alias("left")))
                         .otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["left"].alias("left"))), lambda a: a["text"])
    return F.concat(code, filled)


def _address(entity: Column, secret: str) -> Column:
    """Another network address: a keyed permutation of all four-byte ones."""
    part = lambda i: F.split(entity, r"\.")[i].cast("long")
    step = lambda a, i: F.struct(a["r"].alias("l"), F.pmod(a["l"] + F.pmod(F.xxhash64(F.lit(secret), a["r"], i), F.lit(65536)), F.lit(65536)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(6)), F.struct((part(0) * 256 + part(1)).alias("l"), (part(2) * 256 + part(3)).alias("r")), step,
                       lambda a: F.concat_ws(".", *[x.cast("long") for h in ("l", "r") for x in (F.floor(a[h] / 256), a[h] % 256)]))


def _words(entity: Column) -> Column:
    """The words after a form of address."""
    return F.slice(F.split(entity, " "), 2, 1 << 20)


def _keys(entity: Column) -> Column:
    """What a spelled entity consists of: the whole e-mail address, or given
    names with gender and family name; empty for words that stay."""
    words = _words(entity)
    gender = F.when(entity.rlike(f"^(?:{'|'.join(FEMALE)})\\.? "), "f:").otherwise("m:")
    key = lambda w, i: F.when(w.rlike(_KEPT), "").otherwise(F.concat(F.when(i == F.size(words) - 1, "s:").otherwise(gender), F.lower(w)))
    return (F.when(entity.contains("@"), F.array(F.concat(F.lit("e:"), F.lower(entity))))
            .when(entity.rlike(r"^[\p{L}-]+\.? \p{L}"), F.transform(words, key))
            .otherwise(F.array().cast("array<string>")))


def _all_keys(found: Column) -> Column:
    """The distinct keys of a text's entities."""
    return F.array_remove(F.array_distinct(F.flatten(F.transform(found, _keys))), "")


def _pattern_with_names(found: Column) -> Column:
    """The pattern that also finds the names among a text's entities where
    they stand alone, also in capitals or with a genitive s; null if the text
    has no names."""
    named = F.filter(found, lambda e: e.rlike(r"^[\p{L}-]+\.? \p{L}") & ~e.contains("@"))
    words = F.filter(F.flatten(F.transform(named, _words)), lambda w: ~w.rlike(_KEPT) & ~w.contains("."))
    forms = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(w, F.upper(w), F.initcap(w)))))
    # In falling order a longer name comes before its own beginning.
    return F.when(F.size(forms) > 0, F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{M}])(?:"), F.array_join(F.sort_array(forms, asc=False), "|"),
                                              F.lit(r")(?=[sS]?(?![\p{L}\p{M}]))")))


def _spelled(entity: Column, known: Column, longer: Column, secret: str) -> Column:
    """Surrogate of an e-mail address or a name.  ``known`` has the keys of
    the text, among them that of a name standing alone; ``longer`` maps keys
    that would collide to what is added to their spelling."""
    word = lambda key: F.concat(_spell(key, secret), F.when(key.startswith("f:"), "a").when(key.startswith("m:"), "n").otherwise(""),
                                F.coalesce(F.element_at(longer, key), F.lit("")))
    name = lambda key: F.when(key.rlike(r"\p{IsCyrillic}"), F.initcap(F.translate(word(key), _LATIN, _CYRILLIC))).otherwise(F.initcap(word(key)))
    keys = _keys(entity)
    domain = F.concat(_spell(F.lower(F.substring_index(entity, "@", -1)), secret, 3), F.lit(".example.com"))
    # Compared in capitals, where ß is SS; a family name comes first.
    same = F.array_max(F.filter(known, lambda k: F.upper(F.substring(k, 3, 1 << 20)) == F.upper(entity)))
    alone = F.array(F.coalesce(same, F.concat(F.lit("s:"), F.lower(entity))))
    return (F.when(entity.contains("@"), F.concat(word(keys[0]), F.lit("@"), domain))
            .when(~entity.contains(" "), F.transform(alone, name)[0])
            .otherwise(F.concat_ws(" ", F.split(entity, " ")[0], F.array_join(F.zip_with(_words(entity), keys, lambda w, k: F.when(k == "", w).otherwise(name(k))), " "))))


def surrogate(entity: Column, known: Column, longer: Column, secret: str) -> Column:
    return (F.when(entity.rlike(rf"^{_IP}$") & ~entity.rlike(r"(?:^|\.)(?:2[6-9]|25[6-9]|[3-9][0-9])[0-9](?:\.|$)"), _address(entity, secret))
            .when(entity.rlike(r"^[+(0-9]") & ~entity.contains("@"), _number(entity, secret))
            .otherwise(_spelled(entity, known, longer, secret)))


def replace_personal_data(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` for all personal data found,
    and their number as ``n_entities`` (it replaces a column of that name).

    ``secret`` keys the replacement: equal keys give equal surrogates in
    every run.  Null texts stay null; every row and column stays.
    """
    text = F.col(text_col)
    found = docs.select(F.xxhash64(text).alias("_version"), entities(text).alias("entities")).where(F.size("entities") > 0)
    keys = stored(found.select("_version", F.explode(_all_keys(F.col("entities"))).alias("key")).distinct(), "entities")
    spelled = keys.select("key").distinct().select("key", F.concat(F.substring("key", 1, 2), _spell(F.col("key"), secret)).alias("spelling"))
    shared = spelled.groupBy("spelling").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    place = F.row_number().over(Window.partitionBy("spelling").orderBy("key")) - 1
    # Colliding keys of one spelling are few; the first keeps it.
    longer = (spelled.join(shared, "spelling").select("key", place.alias("place")).where("place > 0")
              .select("key", F.translate(F.hex("place"), "0123456789ABCDEF", CONSONANTS).alias("more")))
    changes = (keys.join(longer, "key").groupBy(F.col("_version").alias("_changed"))
               .agg(F.map_from_entries(F.collect_list(F.struct("key", "more"))).alias("_longer")))
    joined = docs.join(changes, F.xxhash64(text) == F.col("_changed"), "left")
    none = F.create_map().cast("map<string,string>")
    first = with_computed(joined.drop("n_entities"), _first=entities(text))
    named = with_computed(first, _known=_all_keys(F.col("_first")), _pattern=_pattern_with_names(F.col("_first")))
    pattern = F.col("_pattern")
    parts = with_computed(named, _found=F.when(pattern.isNotNull(), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.col("_first")))
    between = F.when(pattern.isNotNull(), F.split(text, pattern, -1)).otherwise(F.split(text, PATTERN, -1))
    longer_of = F.coalesce(F.col("_longer"), none)
    renewed = F.zip_with(between, F.transform("_found", lambda e: surrogate(e, F.col("_known"), longer_of, secret)),
                         lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))))
    return (parts.withColumns({text_col: F.when(F.size("_found") > 0, F.array_join(renewed, "")).otherwise(text),
                               "n_entities": F.coalesce(F.size("_found"), F.lit(0)).cast("long")})
            .drop("_first", "_known", "_pattern", "_found", "_changed", "_longer"))
