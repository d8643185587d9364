"""Settings shared by the access-log audit."""

from __future__ import annotations

import os

#: Largest JSON body the API accepts, in bytes (the body parser's 100 KiB).
BODY_LIMIT_BYTES = 102_400

#: The five role presets of the access middleware and the role each requires.
ROLE_PRESETS = {
    "is_admin": "admin",
    "is_sup": "sup",
    "is_teacher": "maestro",
    "is_parent": "padre",
    "is_student": "estudiante",
}


def signing_key(secret: str | bytes | None = None) -> bytes:
    """The HMAC key of issued tokens: the given one, else the environment
    variable JWT_SECRET."""
    secret = secret or os.environ.get("JWT_SECRET")
    if not secret:
        raise ValueError("set JWT_SECRET to the key that signs the access tokens")
    if isinstance(secret, str):
        secret = secret.encode("utf-8")
    return secret
