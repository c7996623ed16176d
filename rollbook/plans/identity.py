"""Entity resolution: find people who are stored under multiple student ids."""

from pyspark.sql import DataFrame

from rollbook.functions.text import to_lower_case, normalise_name, trim_to_null
from rollbook.operators.components import connected_components
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.groups import KeyGroups
from rollbook.operators.similarity import find_single_typo_pairs
from rollbook.operators.skew import lookup_join, repartition_if_small, tiled_join
from rollbook.scratch import materialize

# Fuzzy matching treats an email with more students than this as a shared, non-identifying address.
MAX_STUDENTS_PER_EMAIL = 10

# Weight of each field's similarity in a pair's match score.
_SIMILARITY_WEIGHTS = {
    "name_similarity": 0.4,
    "email_similarity": 0.35,
    "date_similarity": 0.25,
}


def _build_identity_keys(students: DataFrame) -> DataFrame:
    """Build each student's exact-match keys: ``email`` and ``enrolment`` (joining date and names)."""
    fields = ("first_name", "last_name", "email")
    normalised_exprs = (
        f"{to_lower_case(trim_to_null(field))} AS {field}" for field in fields
    )
    normalised = students.selectExpr(
        "student_id", *normalised_exprs, "string(joining_date) AS joined"
    )
    # The length prefix distinguishes 'ann marie' 'lee' from 'ann' 'marie lee'. Any null part gives a null key.
    enrolment_expr = (
        "concat(joined, ' ', string(length(first_name)), ' ', first_name, last_name)"
    )
    return extend(normalised, enrolment=enrolment_expr)


def build_identity_clusters(students: DataFrame) -> DataFrame:
    """Cluster students who are transitively linked by email, or by names and joining date.

    Students who share a key are linked to the lowest id in the group rather than pairwise, so the
    number of edges stays linear even for an email shared by a million students.
    """
    identity_keys = _build_identity_keys(students).selectExpr(
        "student_id", "posexplode(array(email, enrolment)) AS (kind, identity)"
    )
    grouped = KeyGroups.of(
        identity_keys.filter("identity IS NOT NULL"), "kind", "identity"
    )
    edges = grouped.with_totals(lowest_id="min(student_id)").rows()
    components = connected_components(edges, "student_id", "lowest_id").toDF(
        "student_id", "component"
    )
    clusters = KeyGroups.of(components, "component").with_totals(size="count(*)").rows()
    return students.join(clusters, "student_id", "left").selectExpr(
        "student_id",
        "coalesce(component, student_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _build_match_features(students: DataFrame) -> DataFrame:
    """Build each student's identity keys, normalised ``name`` and, for personal emails, ``mailbox``."""
    features = extend(
        _build_identity_keys(students),
        first_key=normalise_name("first_name"),
        last_key=normalise_name("last_name"),
    )
    email_counts = aggregate_by(
        features.filter("email IS NOT NULL"), ["email"], holders="count(*)"
    )
    shared_emails = materialize(
        email_counts.filter(f"holders > {MAX_STUDENTS_PER_EMAIL}")
    )
    return extend(
        lookup_join(features, shared_emails, ["email"]),
        name="if(first_key < last_key, first_key || ' ' || last_key, last_key || ' ' || first_key)",
        mailbox="if(holders IS NULL, nullif(substring_index(email, '@', 1), ''), NULL)",
    )


def _find_candidate_pairs(features: DataFrame) -> DataFrame:
    """Return pairs ``student_a < student_b`` whose name, date or mailbox differs by at most one typo.

    Students who share an identity key are represented by their lowest id and are not paired with
    each other on that key. Each match is then expanded to all students on both sides.
    """
    blocks = features.selectExpr(
        "student_id",
        """stack(3, 'name', joined, name, enrolment,
                    'date', name, joined, enrolment,
                    'email', first_key, mailbox, email) AS (kind, same, text, identity)""",
    )
    blocks = blocks.filter("same IS NOT NULL AND text IS NOT NULL")
    blocks = (
        KeyGroups.of(blocks, "kind", "same")
        .with_totals("identity", lowest_id="min(student_id)")
        .with_totals(identities="count_if(student_id = lowest_id)")
        .rows()
    )
    blocks = materialize(blocks.filter("identities > 1"))
    blocks = extend(blocks, holders="struct(kind, lowest_id)")
    representatives = repartition_if_small(
        blocks.filter("student_id = lowest_id"), ["student_id"]
    )
    pairs = find_single_typo_pairs(representatives, "holders", "text", ["kind", "same"])
    for side in ("one", "other"):
        members = blocks.selectExpr(f"holders AS {side}", f"student_id AS {side}_id")
        pairs = tiled_join(materialize(pairs), members, [side]).drop(side)
    return pairs.selectExpr(
        "least(one_id, other_id) AS student_a",
        "greatest(one_id, other_id) AS student_b",
    ).distinct()


def _similarity_expr(field: str) -> str:
    return f"1 - levenshtein(a.{field}, b.{field}) / greatest(length(a.{field}), length(b.{field}))"


def find_similar_students(students: DataFrame, min_score: float = 0.75) -> DataFrame:
    """Find pairs of likely duplicate students who have no exact match on an identity key.

    Candidate pairs have the same joining date and a similar name, the same name and a similar
    date, or the same first name and a similar mailbox (the part of a personal email before the @).
    Name matching ignores case, accents and the order of first and last name.
    ``score``, from 0 to 1, is the weighted mean of the field similarities. If either student lacks
    a field, its similarity is null and is excluded from the mean.
    """
    features = materialize(_build_match_features(students))
    pairs = materialize(_find_candidate_pairs(features))
    for side in "ab":
        struct_expr = f"struct(name, email, mailbox, joined, enrolment) AS {side}"
        side_features = features.selectExpr(
            f"student_id AS student_{side}", struct_expr
        )
        pairs = lookup_join(pairs, side_features, [f"student_{side}"], "inner")
    fuzzy_pairs = pairs.filter(
        "(a.email = b.email OR a.enrolment = b.enrolment) IS NOT TRUE"
    )
    similarities = fuzzy_pairs.selectExpr(
        "student_a",
        "student_b",
        f"{_similarity_expr('name')} AS name_similarity",
        f"{_similarity_expr('mailbox')} AS email_similarity",
        # Any two dates share most of their characters, so similarity drops to 0 at three edits.
        """CASE WHEN levenshtein(a.joined, b.joined) > 3 THEN 0
                ELSE 1 - levenshtein(a.joined, b.joined) / 3 END AS date_similarity""",
    )
    weighted_sum = " + ".join(
        f"{weight}D * coalesce({name}, 0)"
        for name, weight in _SIMILARITY_WEIGHTS.items()
    )
    total_weight = " + ".join(
        f"nvl2({name}, {weight}D, 0)" for name, weight in _SIMILARITY_WEIGHTS.items()
    )
    scored = extend(
        similarities, score=f"round(({weighted_sum}) / ({total_weight}), 4)"
    )
    return scored.filter(f"score >= {min_score}")
