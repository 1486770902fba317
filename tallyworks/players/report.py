"""Scouting report definition: roster CSV ingestion, clustering, valuation and output analyses."""

from functools import partial

from tallyworks.plans.report import HEADLINE, Report, Step
from tallyworks.players import analyses, archetypes, valuation
from tallyworks.players.ingest import PLAYERS_EXPORT
from tallyworks.profiling.analyses import column_profile

PLAYERS_REPORT = Report(
    exports=[PLAYERS_EXPORT],
    shared={"clustered": Step(archetypes.with_clusters, "players")},
    analyses={
        HEADLINE: Step(
            analyses.headline,
            "players",
            "attribute_value_correlations",
            "value_regression",
        ),
        "cluster_elbow": Step(archetypes.cluster_elbow, "players"),
        "cluster_assign": Step(archetypes.cluster_assign, "clustered"),
        "cluster_profile": Step(archetypes.cluster_profile, "clustered"),
        "archetype_positions": Step(archetypes.archetype_positions, "clustered"),
        "value_model": Step(valuation.value_model, "players"),
        "value_regression": Step(valuation.value_regression, "value_model"),
        "value_residuals": Step(valuation.value_residuals, "players", "value_model"),
        "mispriced": Step(valuation.mispriced, "value_residuals"),
        "scouting_shortlist": Step(valuation.scouting_shortlist, "value_residuals"),
        "value_cross_validation": Step(valuation.value_cross_validation, "players"),
        "league_value_premium": Step(
            valuation.league_value_premium, "players", "value_model"
        ),
        "profile": Step(column_profile, "players"),
        "attribute_value_correlations": Step(
            analyses.attribute_value_correlations, "players"
        ),
        "correlation_ranking": Step(
            analyses.correlation_ranking, "attribute_value_correlations"
        ),
        "value_by_position": Step(analyses.value_by_position, "players"),
        "roi_by_position": Step(analyses.roi_by_position, "players"),
        "league_pay_vs_performance": Step(
            analyses.league_pay_vs_performance, "players"
        ),
        "age_curve": Step(analyses.age_curve, "players"),
        "top_valuable_by_position": Step(
            partial(analyses.top_valuable_by_position, position="ST"), "players"
        ),
        "position_options": Step(analyses.position_options, "players"),
        "filtered_scouting": Step(analyses.filtered_scouting, "players"),
    },
)
