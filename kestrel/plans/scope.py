"""Which claims are in scope: those whose life or rural contract is in force now.

Validity is judged at ``as_of`` (not at the loss date). Each rule names a contract type,
products, optional loss causes and how the period end is found:

- ``contract``: the contract's own end date;
- ``amended``: the latest end among amendments of the given types, an amendment with no
  end counting as the contract end, or the contract end when there is none;
- ``renewed``: one calendar year after the latest renewal request, or after the start.

A period is valid while ``end + 1 day > as_of``; a null end is never valid.
Amendments are reduced to one row per contract before they meet the contracts, so a
contract with many amendments costs one aggregate row, not a join fan-out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIFE = "VIDA"
RURAL = "RURAL"
LIFE_CAUSES = (103, 298, 428)  # loss causes covered by life products


@dataclass(frozen=True)
class ScopeRule:
    category: str
    contract_type: str
    products: tuple[int, ...]
    end_rule: str  # "contract", "amended" or "renewed"
    amendment_types: tuple[int, ...] = ()
    causes: tuple[int, ...] | None = None
    require_contract_end: bool = False


# Product groups and amendment types of the five in-scope branches.
SCOPE_RULES = (
    ScopeRule(LIFE, "A", (1217, 1218, 1235, 1236, 1237), "amended", (314,), LIFE_CAUSES),
    ScopeRule(RURAL, "A", (1152, 1204), "contract"),
    ScopeRule(LIFE, "E", (721, 1174, 1177, 1179, 1180, 1181, 1182, 1196), "amended", (314, 250),
              LIFE_CAUSES, require_contract_end=True),
    ScopeRule(RURAL, "E", (155,), "contract"),
    ScopeRule(LIFE, "E", (121, 135, 136, 716), "renewed", (202,), LIFE_CAUSES),
)

HOME = "RESIDENCIAL"

# Home/rural profile: product groups of the three in-scope branches (policy periods for
# home and rural products, enrolment periods for home products); each ends at the
# contract end.
SCOPE_RULES_HOME_RURAL = (
    ScopeRule(HOME, "A", (106, 116, 1220, 1221, 1222, 1223, 1224, 1241, 1242), "contract"),
    ScopeRule(RURAL, "A", (230,), "contract"),
    ScopeRule(HOME, "E", (1167, 1176, 1178), "contract"),
)

SCOPE_COLUMNS = ["sinistro_id", "proposta_id", "produto_id", "categoria", "nr_ptc_aviso",
                 "evento_sinistro_id", "dt_aviso_sinistro", "dt_ocorrencia_sinistro",
                 "situacao", "solicitante_id"]


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def _type_tag(types: tuple[int, ...]) -> str:
    return "_".join(str(t) for t in types)


def amendment_summary(amendments: DataFrame, type_groups: list[tuple[int, ...]],
                      renewal_types: list[tuple[int, ...]]) -> DataFrame:
    """One row per contract: for each group of end-moving types, the latest new end,
    whether one of them has no end, and how many there are; for each renewal group the
    latest request date. Repeated amendment rows change nothing."""
    aggs = []
    t = F.col("tp_endosso_id")
    for types in type_groups:
        tag = _type_tag(types)
        hit = t.isin(*types)
        aggs += [F.max(F.when(hit, F.col("dt_fim_vigencia_end"))).alias(f"end_{tag}"),
                 F.max(F.when(hit, F.col("dt_fim_vigencia_end").isNull())).alias(f"open_{tag}"),
                 F.count(F.when(hit, F.lit(1))).alias(f"n_{tag}")]
    for types in renewal_types:
        aggs.append(F.max(F.when(t.isin(*types), F.col("dt_pedido_endosso"))).alias(f"renew_{_type_tag(types)}"))
    return amendments.groupBy("proposta_id").agg(*aggs)


def amended_end(types: tuple[int, ...]) -> Column:
    """max over amendments of coalesce(amendment end, contract end); contract end if none.
    Expects the columns of :func:`amendment_summary` joined to the contract."""
    tag = _type_tag(types)
    contract_end = F.col("dt_fim_vigencia")
    with_amendments = F.greatest(F.col(f"end_{tag}"), F.when(F.col(f"open_{tag}"), contract_end))
    return F.when(F.coalesce(F.col(f"n_{tag}"), F.lit(0)) == 0, contract_end).otherwise(with_amendments)


def renewed_end(types: tuple[int, ...]) -> Column:
    """One calendar year after the latest renewal request, else after the start; the time
    of day is kept and 29 February moves to 28 February."""
    base = F.coalesce(F.col(f"renew_{_type_tag(types)}"), F.col("dt_inicio_vigencia"))
    return base + F.make_ym_interval(F.lit(1), F.lit(0))


def valid_until(end: Column, as_of: Column) -> Column:
    """``end + 1 day > as_of``; false for a null end."""
    return F.coalesce(end + F.expr("INTERVAL 1 DAY") > as_of, F.lit(False))


def _end_for(rule: ScopeRule) -> Column:
    if rule.end_rule == "contract":
        return F.col("dt_fim_vigencia")
    if rule.end_rule == "amended":
        return amended_end(rule.amendment_types)
    if rule.end_rule == "renewed":
        return renewed_end(rule.amendment_types)
    raise ValueError(f"unknown end rule {rule.end_rule!r}")


def contracts_with_amendments(contracts: DataFrame, amendments: DataFrame,
                              rules=SCOPE_RULES) -> DataFrame:
    type_groups = sorted({r.amendment_types for r in rules if r.end_rule == "amended"})
    renewal = sorted({r.amendment_types for r in rules if r.end_rule == "renewed"})
    if not type_groups and not renewal:
        return contracts
    summary = amendment_summary(amendments, type_groups, renewal)
    return contracts.join(summary, on="proposta_id", how="left")


def claim_scope(claims: DataFrame, contracts: DataFrame, amendments: DataFrame,
                as_of: dt.datetime | str, rules=SCOPE_RULES, status: str = "i") -> DataFrame:
    """In-scope claims with their category. The proposal status test is exact."""
    now = ts_literal(as_of)
    c = contracts_with_amendments(
        contracts.filter((F.col("situacao") == F.lit(status)) & (F.col("dt_inicio_vigencia") <= now)),
        amendments, rules)
    joined = claims.join(
        c.select("proposta_id", "tipo", F.col("produto_id"), "dt_inicio_vigencia", "dt_fim_vigencia",
                 *[x for x in c.columns if x.startswith(("end_", "open_", "n_", "renew_"))]),
        on="proposta_id", how="inner")
    category = None
    for rule in rules:
        cond = (F.col("tipo") == F.lit(rule.contract_type)) & F.col("produto_id").isin(*rule.products)
        if rule.causes is not None:
            cond = cond & F.col("evento_sinistro_id").isin(*rule.causes)
        if rule.require_contract_end:
            cond = cond & F.col("dt_fim_vigencia").isNotNull()
        cond = cond & valid_until(_end_for(rule), now)
        category = (F.when(cond, F.lit(rule.category)) if category is None
                    else category.when(cond, F.lit(rule.category)))
    return (joined.withColumn("categoria", category)
                  .filter(F.col("categoria").isNotNull())
                  .select(*SCOPE_COLUMNS))


def validity_extended(contracts: DataFrame, amendments: DataFrame, as_of,
                      contract_type: str = "A", types: tuple[int, ...] = (314,)) -> DataFrame:
    """Per contract of ``contract_type``: effective end after end-moving amendments, and
    whether it is still in force at ``as_of``."""
    summary = amendment_summary(amendments, [types], [])
    c = contracts.filter(F.col("tipo") == F.lit(contract_type)).join(summary, on="proposta_id", how="left")
    end = amended_end(types)
    return c.select("proposta_id", end.alias("effective_end"),
                    valid_until(end, ts_literal(as_of)).alias("valid"))


def validity_renewed(contracts: DataFrame, amendments: DataFrame, as_of,
                     contract_type: str = "E", types: tuple[int, ...] = (202,)) -> DataFrame:
    """Per contract of ``contract_type``: in force for a year and a day after its last
    renewal request (or its start)."""
    summary = amendment_summary(amendments, [], [types])
    c = contracts.filter(F.col("tipo") == F.lit(contract_type)).join(summary, on="proposta_id", how="left")
    end = renewed_end(types)
    return c.select("proposta_id", end.alias("renewed_until"),
                    valid_until(end, ts_literal(as_of)).alias("valid"))


def claims_valid_at(claims: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """Claims joined to their contract period when ``start <= as_of < end + 1 day``.
    Contracts with no type (no period row) are left out."""
    now = ts_literal(as_of)
    periods = contracts.filter(
        F.col("tipo").isNotNull() & (F.col("dt_inicio_vigencia") <= now) & valid_until(F.col("dt_fim_vigencia"), now))
    return claims.select("sinistro_id", "proposta_id").join(
        periods.select("proposta_id", "dt_inicio_vigencia", "dt_fim_vigencia"), on="proposta_id", how="inner"
    ).select("sinistro_id", "proposta_id", "dt_inicio_vigencia", "dt_fim_vigencia")
