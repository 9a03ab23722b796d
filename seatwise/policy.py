"""Deployment settings shared by every job.

The values describe the organisation the jobs run for: which service's
audit rows count as product use, what a service account looks like, which
log holds the prompts, and the product's display name.  Every operator takes
a ``Policy`` so another deployment only changes this object.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Method-name substrings that mark a real user query (assistant, search,
# answer and converse calls); matched case-sensitively anywhere in the name.
USER_QUERY_METHODS = (
    "StreamAssist",
    "SearchService.Search",
    "ConversationalSearchService.AnswerQuery",
    "ConversationalSearchService.ConverseConversation",
)


@dataclass(frozen=True)
class Policy:
    service_name: str = "assistengine.apis.example"
    service_account_suffix: str = ".svcaccount.example"
    project_id: str = "larkfield-assist-prod"
    default_product: str = "Assist Enterprise"
    agent_name: str = "seat-governance"
    user_query_methods: tuple[str, ...] = field(default=USER_QUERY_METHODS)
    inactivity_days: int = 45
    usage_days_back: int = 30
    audit_hours_back: int = 24
    prompt_tolerance_ms: int = 30_000
    # Daily audit windows close at this hour (UTC), matching the daily run.
    audit_close_hour: int = 21

    @property
    def activity_log(self) -> str:
        """Log name that holds the prompt rows of the main project."""
        return f"projects/{self.project_id}/logs/{self.service_name}%2Fuser_activity"


def store_path(project_id: str) -> str:
    """Licence store resource of a project."""
    return f"projects/{project_id}/locations/global/userStores/default_user_store"


DEFAULT_POLICY = Policy()
