"""Build the nationwide company relationship graph."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.operators.keyed import join_aggregate
from garimpo.operators.partners import persons, get_corporate_shareholdings
from garimpo.sources.registry import Registry
from garimpo.sources.scratch import materialize


class CompanyLinks:
    """Graph of registered companies linked by ownership or a shared individual partner.

    ``affiliations`` maps each ``cnpj_basico`` to its ``person`` IDs. If it is omitted, partner rows
    with the same masked CPF and name are treated as the same person.
    """

    def __init__(self, registry: Registry, affiliations: DataFrame | None = None):
        self._companies = registry.companies
        self._partners = registry.partners
        person_key_sql = (
            "concat(length(masked_number), ':', masked_number, name) AS person"
        )
        self._seats = affiliations or persons(self._partners).selectExpr(
            "cnpj_basico", person_key_sql
        )

    def ownership(self) -> DataFrame:
        """Return the distinct edges from owner (``parent``) to owned company (``child``)."""
        holdings = get_corporate_shareholdings(self._partners)
        for join_key in ("cnpj_basico", "owner"):
            holdings = holdings.join(
                self._unregistered.toDF(join_key), join_key, "anti"
            )
        return holdings.selectExpr("owner AS parent", "cnpj_basico AS child").distinct()

    def spanning_edges(self) -> DataFrame:
        """Return edges (``a``, ``b``) that preserve the graph's connected components.

        Each person's companies are connected as a star around one of them instead of as a clique.
        """
        star_edges = self._shared_seats().selectExpr("anchor AS a", "cnpj_basico AS b")
        return star_edges.union(self.ownership())

    def memberships(self) -> DataFrame:
        """Return (``hub``, ``vertex``) pairs. Companies are linked if and only if they share a hub.

        A hub is either a person with multiple companies or an ownership edge between two companies.
        """
        person_hubs = self._shared_seats().selectExpr(
            "person AS hub", "cnpj_basico AS vertex"
        )
        ownership_hubs = self.ownership().selectExpr(
            "concat('>', parent, child)", "explode(array(parent, child))"
        )
        return person_hubs.union(ownership_hubs)

    def _shared_seats(self) -> DataFrame:
        """Return the affiliations of people with multiple companies.

        ``anchor`` is the smallest CNPJ root among each person's companies.
        """
        affiliations = self._seats.distinct().join(
            self._unregistered, "cnpj_basico", "anti"
        )
        shared_partners = (
            affiliations.groupBy("person")
            .agg(
                F.expr("min(cnpj_basico) AS anchor"), F.expr("max(cnpj_basico) AS last")
            )
            .where("anchor < last")
        )
        return join_aggregate(affiliations, shared_partners, "person", "inner")

    @cached_property
    def _unregistered(self) -> DataFrame:
        """CNPJ roots referenced by partner rows but missing from the company table.

        This set is usually small, so an anti join against it avoids a shuffle. Joining against the
        registered companies would require a shuffle for each link type.
        """
        return materialize(
            self._companies.selectExpr("cnpj_basico", "true AS registered")
            .union(self._partners.selectExpr("cnpj_basico", "false"))
            .union(
                get_corporate_shareholdings(self._partners).selectExpr("owner", "false")
            )
            .groupBy("cnpj_basico")
            .agg(F.expr("bool_or(registered) AS registered"))
            .where("NOT registered")
            .drop("registered")
        )
