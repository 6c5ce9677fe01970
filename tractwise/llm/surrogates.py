"""Pseudonymize personal data and secrets with format-preserving surrogates, using only Spark SQL.

A surrogate is derived from a secret key and the entity, so every mention of an entity gets the same
one, regardless of document or formatting. It preserves the entity's script and format, a name's
gender, a card's network and an account's country. Candidates are checked for collisions across the
corpus: no two entities share a surrogate, and no surrogate equals a real entity. Given names are
exempt from the last rule. They are permuted within their list, which needs no collision check.

The key appears in the query plan, so treat Spark's logs as being as sensitive as the key.
"""

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.parsing import evaluate_once
from tractwise.llm.entities import (
    GIVEN_NAMES,
    build_mention_pattern,
    extract_person_names,
    parse_mention,
)
from tractwise.llm.tables import (
    DOCUMENT_KEY,
    CheckpointStore,
    join_to_documents,
    document_key_columns,
    create_persistent_store,
    temporary,
    unused_column_name,
)

CANDIDATES_PER_PASS = 4
MAX_PASSES = 25
# An entity unassigned after this many passes has a nearly exhausted format and gets a longer surrogate.
SAME_LENGTH_PASSES = 4

_ENTITY_KEY = ["kind", "identity"]
# Numbers are compared ignoring separators, and addresses are compared ignoring case.
_NUMERIC_KINDS = ("bank_account", "card", "national_id", "phone")
_HEX_ADDRESS_KINDS = ("ipv6_address", "mac_address")
_CASE_INSENSITIVE_KINDS = ("email", *_HEX_ADDRESS_KINDS)
# The minimum value and the number of values for IPv4 octets with one, two and three digits.
_OCTET_RANGES = ([0, 10, 100], [10, 90, 156])


def _letters_in_range(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


# The replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": string.digits,
    r"\p{IsLatin}": string.ascii_lowercase,
    r"\p{IsCyrillic}": _letters_in_range("а", "я"),
    r"\p{IsGreek}": _letters_in_range("α", "ρ") + _letters_in_range("τ", "ω"),
    r"\p{IsArabic}": _letters_in_range("ا", "غ"),
    r"\p{IsHebrew}": _letters_in_range("א", "ת"),
    r"\p{IsDevanagari}": _letters_in_range("क", "ह"),
    r"\p{IsHiragana}": _letters_in_range("あ", "ん"),
    r"\p{IsKatakana}": _letters_in_range("ア", "ン"),
    r"\p{IsHangul}": _letters_in_range("가", "갷"),
    r"\p{IsHan}": _letters_in_range("一", "仿"),
    r"\p{L}": string.ascii_lowercase,
}
_HEX_ALPHABETS = {r"\d": string.digits, r"\p{L}": "abcdef"}
# The consonants and vowels used to generate surnames, by script.
_CONSONANTS_AND_VOWELS = {
    r"^\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу"),
    r"^\p{IsGreek}": ("βγδζθκλμνπρτφ", "αεηιο"),
    "": ("bdfghklmnprstvz", "aeiou"),
}


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace entities in ``text`` with surrogates, and list their kinds and values in ``surrogates``.

    The full text is scanned. A text that is null, empty or has no entities is left unchanged, with
    an empty list. Ids may be null or duplicated; duplicate rows get the same result. An existing
    ``surrogates`` column is overwritten. When a format is nearly exhausted, surrogates get longer;
    for a fixed-length format such as a card number, this raises ``RuntimeError``.
    """
    temp_col = unused_column_name(docs)
    replacements = F.col(temp_col)
    segments = F.split("text", build_mention_pattern(replacements["names"]))
    values = replacements["surrogates"]["value"]
    interleaved = F.zip_with(
        segments, values, lambda segment, value: F.concat_ws("", segment, value)
    )
    output_columns = {
        "text": F.when(replacements.isNull(), F.col("text")).otherwise(
            F.array_join(interleaved, "")
        ),
        "surrogates": F.coalesce(replacements["surrogates"], F.array()),
    }
    return (
        join_to_documents(docs, _build_replacements(docs, secret_key), temp_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def assign_surrogates(
    entities: DataFrame, secret_key: str, checkpoints: CheckpointStore
) -> DataFrame:
    """Assign a ``surrogate`` to each row of a checkpointed table of distinct ``kind`` and ``identity``.

    Each pass generates a few candidates per unassigned entity. Collisions are resolved in favor of
    the lowest ``(attempt, identity)``. Real and already assigned values are reserved with attempt
    -1, so they take precedence over every candidate.
    """
    is_given_name = F.col("kind") == "given_name"
    assigned_df = entities.filter(is_given_name).withColumn(
        "surrogate", _surrogate_given_name(secret_key)
    )
    pending_df = entities.filter(~is_given_name)
    for start in range(0, MAX_PASSES * CANDIDATES_PER_PASS, CANDIDATES_PER_PASS):
        attempts = F.sequence(F.lit(start), F.lit(start + CANDIDATES_PER_PASS - 1))
        inner_hash = F.sha2(
            F.concat_ws("\n", F.lit(secret_key), *_ENTITY_KEY, "attempt"), 256
        )
        candidates_df = (
            pending_df.select(*_ENTITY_KEY, F.explode(attempts).alias("attempt"))
            .withColumn(
                "value",
                evaluate_once(
                    F.sha2(F.concat(F.lit(secret_key), inner_hash), 256),
                    _generate_candidate,
                ),
            )
            .select("kind", "value", "attempt", "identity")
        )
        reserved_df = entities.select(*_ENTITY_KEY).union(
            assigned_df.select("kind", "surrogate")
        )
        accepted_df = (
            candidates_df.union(reserved_df.select("*", F.lit(-1), F.lit("")))
            .groupBy("kind", "value")
            .agg(F.min(F.struct("attempt", "identity")).alias("claim"))
            .select("kind", "value", "claim.*")
            .filter("attempt >= 0")
        )
        pass_result_df = checkpoints.store(
            accepted_df.unionByName(
                pending_df.select(*_ENTITY_KEY), allowMissingColumns=True
            )
            .groupBy(*_ENTITY_KEY)
            .agg(F.min_by("value", "attempt").alias("surrogate"))
        )
        assigned_df = assigned_df.unionByName(
            pass_result_df.filter("surrogate IS NOT NULL")
        )
        pending_df = pass_result_df.filter("surrogate IS NULL")
        if (pending_row := pending_df.first()) is None:
            return assigned_df
    raise RuntimeError(
        f"No unused value is left in the format of some {pending_row.kind}."
    )


def _build_replacements(docs: DataFrame, secret_key: str) -> DataFrame:
    """Persist one row per document with mentions, holding its ``names`` and ordered ``surrogates``."""
    kind, core = F.col("kind"), F.col("core")
    identity = (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace(core, r"\W", ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(core))
        .otherwise(core)
    )
    matches = F.regexp_extract_all("text", build_mention_pattern(F.col("names")), 0)
    with temporary(docs.sparkSession) as checkpoints:
        mentions_df = checkpoints.store(
            docs.select(
                *document_key_columns(),
                "text",
                extract_person_names(F.col("text")).alias("names"),
            )
            .select(
                *DOCUMENT_KEY,
                "names",
                F.posexplode(matches).alias("position", "mention"),
            )
            .select(
                *DOCUMENT_KEY,
                "position",
                F.when(F.col("position") == 0, F.col("names")).alias("names"),
                F.inline(F.array(parse_mention(F.col("mention")))),
            )
            .withColumn("identity", identity)
        )
        surrogates_df = assign_surrogates(
            checkpoints.store(mentions_df.select(*_ENTITY_KEY).distinct()),
            secret_key,
            checkpoints,
        )
        value = F.concat(
            "before", _match_mention_format(F.col("surrogate")), "after"
        ).alias("value")
        indexed_surrogate = F.struct(
            "position", F.struct("kind", value).alias("surrogate")
        )
        return create_persistent_store(docs.sparkSession).store(
            mentions_df.join(surrogates_df.hint("merge"), _ENTITY_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.max("names").alias("names"),
                F.sort_array(F.collect_set(indexed_surrogate))["surrogate"].alias(
                    "surrogates"
                ),
            )
        )


def _surrogate_given_name(secret_key: str) -> Column:
    """Map a given name to the next one of the same script and gender in a keyed cyclic permutation."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(shuffled, shuffled[1:] + shuffled)
        ]
    return F.str_to_map(F.lit(",".join(pairs)))[F.col("identity")]


def _generate_candidate(seed: Column) -> Column:
    """Generate a synthetic value in the format of the row's entity."""
    kind, identity = F.col("kind"), F.col("identity")
    is_hex = (kind == "secret") & identity.rlike(r"^(?i)[0-9a-f]+\z")
    extra_length = F.expr(
        f"greatest(int(attempt / {CANDIDATES_PER_PASS}) + 1 - {SAME_LENGTH_PASSES}, 0)"
    )
    padding = F.repeat(F.lit("a"), extra_length)
    return (
        F.when(kind == "surname", _generate_surname(F.concat(identity, padding), seed))
        .when(kind == "ip_address", _generate_ip_address(identity, extra_length, seed))
        .when(kind == "card", _generate_card_number(identity, seed))
        .when(kind == "bank_account", _generate_iban(identity, seed))
        .when(
            kind.isin(*_NUMERIC_KINDS, *_HEX_ADDRESS_KINDS),
            _randomize_characters(identity, seed, _HEX_ALPHABETS),
        )
        .when(
            is_hex,
            _randomize_characters(F.concat(padding, identity), seed, _HEX_ALPHABETS),
        )
        .otherwise(_randomize_characters(F.concat(padding, identity), seed, _ALPHABETS))
    )


def _draw(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _pick_character(seed: Column, position: Column, alphabet: str) -> Column:
    return F.substring(F.lit(alphabet), _draw(seed, position, len(alphabet)) + 1, 1)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _match_case(reference: Column, char: Column) -> Column:
    return F.when(reference.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)


def _randomize_characters(
    text: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    """Replace each letter and digit with a random one from its alphabet, preserving punctuation."""

    def randomize_char(char: Column, position: Column) -> Column:
        branches = [
            F.when(char.rlike(pattern), _pick_character(seed, position, alphabet))
            for pattern, alphabet in alphabets.items()
        ]
        return _match_case(char, F.coalesce(*branches, char))

    return _map_characters(text, randomize_char)


def _generate_surname(name: Column, seed: Column) -> Column:
    """Generate alternating consonants and vowels in the name's script, of about the same length."""
    length = F.greatest(F.length(name), F.lit(4))

    def pick_letter(position: Column) -> Column:
        return F.coalesce(
            *(
                F.when(
                    name.rlike(script) & (position % 2 == parity),
                    _pick_character(seed, position, letters),
                )
                for script, letter_groups in _CONSONANTS_AND_VOWELS.items()
                for parity, letters in enumerate(letter_groups)
            )
        )

    return F.initcap(
        F.array_join(F.transform(F.sequence(F.lit(0), length - 1), pick_letter), "")
    )


def _generate_ip_address(address: Column, extra_digits: Column, seed: Column) -> Column:
    """Generate four valid octets, each with its original digit count plus up to ``extra_digits``."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        num_digits = F.least(F.length(octet) + extra_digits, F.lit(3))
        min_value, num_choices = (
            F.lit(lookup)[num_digits - 1] for lookup in _OCTET_RANGES
        )
        return (min_value + _draw(seed, position, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit (the network) and a valid Luhn check digit."""
    length = F.length(number)

    def digit_at(position: Column) -> Column:
        return F.when(position == 1, F.ascii(number) - ord("0")).otherwise(
            _draw(seed, position, 10)
        )

    def add_luhn_term(acc: Column, position: Column) -> Column:
        weighted = digit_at(position) * (1 + (length - position) % 2)
        return acc + weighted - F.when(weighted > 9, 9).otherwise(0)

    positions = F.sequence(F.lit(1), length - 1)
    check_digit = F.pmod(-F.aggregate(positions, F.lit(0), add_luhn_term), 10)
    return F.array_join(
        F.array_append(F.transform(positions, digit_at), check_digit).cast(
            "array<string>"
        ),
        "",
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code, a new account number and valid check digits."""
    country = F.substring(number, 1, 2)

    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def build_iban(account: Column) -> Column:
        chars = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(chars, F.lit(0), update_mod97)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    alphabets = {r"\d": string.digits, "": string.ascii_lowercase}
    return evaluate_once(
        _randomize_characters(F.substr(number, F.lit(5)), seed, alphabets), build_iban
    )


def _match_mention_format(surrogate: Column) -> Column:
    """Apply the separators or capitalization of the mention's ``core`` to the surrogate."""
    kind, core = F.col("kind"), F.col("core")

    def replace_word_char(char: Column, position: Column) -> Column:
        surrogate_position = F.regexp_count(F.left(core, position + 1), F.lit(r"\w"))
        return F.when(
            char.rlike(r"\w"), F.substring(surrogate, surrogate_position, 1)
        ).otherwise(char)

    def restore_case(char: Column, position: Column) -> Column:
        return _match_case(F.substring(core, position + 1, 1), char)

    return (
        F.when(kind.isin(*_NUMERIC_KINDS), _map_characters(core, replace_word_char))
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS),
            _map_characters(surrogate, restore_case),
        )
        .otherwise(surrogate)
    )
