"""Column groups of a labelled table and the guards that keep targets out of fitted features.

A :class:`TableSpec` holds names only. The flow table's default spec below lists the 45 raw
columns in their canonical order with each column's role; everything else (kept columns,
features, routing blocks, comparison keys) is derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The 45 raw columns of a flow partition, in canonical order, with their role:
# dropped (never used), categorical, skewed (log1p before scaling), numeric, target.
FLOW_COLUMN_ROLES: tuple[tuple[str, str, str], ...] = (
    ("id", "bigint", "dropped"),
    ("dur", "double", "skewed"),
    ("proto", "string", "categorical"),
    ("service", "string", "categorical"),
    ("state", "string", "categorical"),
    ("spkts", "bigint", "skewed"),
    ("dpkts", "bigint", "skewed"),
    ("sbytes", "bigint", "skewed"),
    ("dbytes", "bigint", "skewed"),
    ("rate", "double", "skewed"),
    ("sttl", "bigint", "numeric"),
    ("dttl", "bigint", "numeric"),
    ("sload", "double", "skewed"),
    ("dload", "double", "skewed"),
    ("sloss", "bigint", "skewed"),
    ("dloss", "bigint", "skewed"),
    ("sinpkt", "double", "skewed"),
    ("dinpkt", "double", "skewed"),
    ("sjit", "double", "skewed"),
    ("djit", "double", "skewed"),
    ("swin", "bigint", "numeric"),
    ("stcpb", "bigint", "dropped"),
    ("dtcpb", "bigint", "dropped"),
    ("dwin", "bigint", "numeric"),
    ("tcprtt", "double", "numeric"),
    ("synack", "double", "numeric"),
    ("ackdat", "double", "numeric"),
    ("smean", "bigint", "numeric"),
    ("dmean", "bigint", "numeric"),
    ("trans_depth", "bigint", "numeric"),
    ("response_body_len", "bigint", "skewed"),
    ("ct_srv_src", "bigint", "numeric"),
    ("ct_state_ttl", "bigint", "numeric"),
    ("ct_dst_ltm", "bigint", "numeric"),
    ("ct_src_dport_ltm", "bigint", "numeric"),
    ("ct_dst_sport_ltm", "bigint", "numeric"),
    ("ct_dst_src_ltm", "bigint", "numeric"),
    ("is_ftp_login", "bigint", "dropped"),
    ("ct_ftp_cmd", "bigint", "numeric"),
    ("ct_flw_http_mthd", "bigint", "numeric"),
    ("ct_src_ltm", "bigint", "numeric"),
    ("ct_srv_dst", "bigint", "numeric"),
    ("is_sm_ips_ports", "bigint", "numeric"),
    ("attack_cat", "string", "target"),
    ("label", "bigint", "target"),
)

# The suspect column pair whose presence is toggled by the with/without variants.
FLOW_SHORTCUT_PAIR: tuple[str, str] = ("sttl", "ct_state_ttl")

# Tokens read as missing in raw CSV text; the literal "-" is a value, not one of them.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "nan", "NULL", "None", "n/a")

VARIANT_WITH = "with_ttl"
VARIANT_WITHOUT = "without_ttl"
VARIANTS: tuple[str, str] = (VARIANT_WITH, VARIANT_WITHOUT)


class SpecError(ValueError):
    """Raised when a column list is inconsistent with a table or with its own rules."""


@dataclass(frozen=True)
class TableSpec:
    """Names and roles of a labelled table. Holds no data."""

    columns: tuple[tuple[str, str, str], ...]
    shortcut: tuple[str, ...] = ()
    label_column: str = "attack_cat"
    id_column: str = "id"
    service_column: str | None = "service"
    extras: dict = field(default_factory=dict)

    @property
    def raw(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    def types(self) -> dict[str, str]:
        return {c: t for c, t, _ in self.columns}

    def role_of(self, name: str) -> str:
        return {c: r for c, _, r in self.columns}[name]

    def _with_role(self, *roles: str) -> list[str]:
        return [c for c, _, r in self.columns if r in roles]

    @property
    def dropped(self) -> list[str]:
        return self._with_role("dropped")

    @property
    def targets(self) -> list[str]:
        return self._with_role("target")

    @property
    def kept(self) -> list[str]:
        """All columns but the dropped ones: features first, then targets."""
        return self.features + self.targets

    @property
    def features(self) -> list[str]:
        return self._with_role("categorical", "skewed", "numeric")

    @property
    def categorical(self) -> list[str]:
        return self._with_role("categorical")

    @property
    def skewed(self) -> list[str]:
        return self._with_role("skewed")

    @property
    def numeric(self) -> list[str]:
        return self._with_role("numeric")

    @property
    def numeric_features(self) -> list[str]:
        """Skewed and numeric features in canonical order (every non-categorical feature)."""
        return self._with_role("skewed", "numeric")

    def features_for(self, include_shortcut: bool) -> list[str]:
        feats = self.features
        if include_shortcut:
            return feats
        return [c for c in feats if c not in self.shortcut]

    def variant_features(self, variant: str) -> list[str]:
        if variant not in VARIANTS:
            raise SpecError(f"unknown variant {variant!r}")
        return self.features_for(variant == VARIANT_WITH)

    def key(self, name: str) -> list[str]:
        """Comparison key for row equality: full_row = features + targets, features_only = features."""
        if name == "full_row":
            return self.kept
        if name == "features_only":
            return self.features
        raise SpecError(f"unknown comparison key {name!r}; use 'full_row' or 'features_only'")

    def check_routing(self) -> None:
        blocks = [set(self.categorical), set(self.skewed), set(self.numeric)]
        union = set().union(*blocks)
        if sum(len(b) for b in blocks) != len(union) or union != set(self.features):
            raise SpecError("categorical, skewed and numeric blocks must split the features exactly")

    def check_frame(self, df: DataFrame) -> None:
        """Ordered column equality with the raw list; names missing and unexpected ones."""
        got = list(df.columns)
        if got != self.raw:
            missing = [c for c in self.raw if c not in got]
            unexpected = [c for c in got if c not in self.raw]
            raise SpecError(
                f"columns differ from the expected order; missing={missing} unexpected={unexpected}"
            )


def spec_from_roles(rows: list[tuple[int, str, str, str, bool]]) -> TableSpec:
    """Build a spec from (position, name, spark_type, role, shortcut) rows, e.g. a column_roles table."""
    ordered = sorted(rows, key=lambda r: r[0])
    type_names = {"long": "bigint", "integer": "int"}
    columns = tuple((n, type_names.get(t, t), r) for _, n, t, r, _ in ordered)
    shortcut = tuple(n for _, n, _, _, s in ordered if s)
    return TableSpec(columns=columns, shortcut=shortcut)


def assert_no_leakage(features: list[str], forbidden: list[str]) -> None:
    """Refuse to fit when a target, excluded or dropped column is among the features."""
    bad = [c for c in features if c in set(forbidden)]
    if bad:
        raise SpecError(f"columns {bad} must never be fitted as features")


def parse_exclude(values: list[str] | str | None) -> list[str]:
    """Repeated and/or comma-separated names -> trimmed, de-duplicated, order kept."""
    if values is None:
        return []
    if isinstance(values, str):
        values = [values]
    out: list[str] = []
    for v in values:
        for part in v.split(","):
            name = part.strip()
            if name and name not in out:
                out.append(name)
    return out


def shortcut_state(features: list[str], pair: tuple[str, ...]) -> str:
    """'both', 'none' or 'partial' presence of the shortcut pair among features."""
    n = len(set(features) & set(pair))
    if n == len(pair):
        return "both"
    return "none" if n == 0 else "partial"


FLOW_SPEC = TableSpec(columns=FLOW_COLUMN_ROLES, shortcut=FLOW_SHORTCUT_PAIR)
