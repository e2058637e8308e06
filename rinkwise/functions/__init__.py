"""Column expressions shared by the jobs: clock, strength, scopes, codes, geometry.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from rinkwise.functions.columns import (
    NET_X,
    PREV_EVENT_CODES,
    SCOPES,
    SHOT_TYPE_CODES,
    clock_seconds,
    code_of,
    eligible_shot,
    evaluation_scope,
    goal_label,
    scope_filter,
    situation,
    strength_digit,
)

__all__ = [
    "NET_X",
    "PREV_EVENT_CODES",
    "SCOPES",
    "SHOT_TYPE_CODES",
    "clock_seconds",
    "code_of",
    "eligible_shot",
    "evaluation_scope",
    "goal_label",
    "scope_filter",
    "situation",
    "strength_digit",
]
