"""Event types referenced by reports. Other types are still stored and counted."""

LOGIN = "user_login"
CREATE = "document_created"
EDIT = "document_edit"
COMMENT = "comment_added"
SHARE = "document_shared"
