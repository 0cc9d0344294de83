"""Synthetic training phrases for the secret tagger. All values are randomly generated; none is a real credential."""

from __future__ import annotations

import random
import re
import string

# In a template, the placeholder ``{hex:32:64}`` expands to 32 to 64 random characters from the named alphabet.
ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base36": string.ascii_lowercase + string.digits,
    "BASE36": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "symbol": "!#$%&*@",
}

# Keys count as secrets in any context. These cover generic keys and the published formats of common services.
KEY_FORMATS = (
    "{hex:24:64}",
    "{HEX:32:64}",
    "{base62:24:48}",
    "{base64:40:40}",
    "{base64:22:86}==",
    "AKIA{BASE36:16:16}",
    "ASIA{BASE36:16:16}",
    "AIza{url64:35:35}",
    "ghp_{base62:36:36}",
    "glpat-{url64:20:20}",
    "sk-{base62:32:48}",
    "sk_live_{base62:24:32}",
    "xoxb-{digit:10:13}-{digit:10:13}-{base62:24:24}",
    "eyJ{base62:17:33}.eyJ{base62:24:60}.{url64:43:43}",
)

# Passwords count as secrets only when the surrounding context identifies them as credentials.
PASSWORD_FORMATS = (
    "{base62:8:18}",
    "{base36:8:18}",
    "{lower:4:9}{digit:1:4}",
    "{upper:1:1}{lower:3:8}{digit:1:4}",
    "{base62:3:8}{symbol:1:1}{base62:3:8}",
)
SECRET_CONTEXTS = (
    'password = "{}"',
    "passwd: {}",
    "pwd={}",
    "DB_PASS='{}'",
    'token = "{}"',
    '"api_key": "{}"',
    "client_secret={}",
    "access_key = {}",
    "private_key: '{}'",
    "Authorization: Bearer {}",
    "X-Api-Key: {}",
    "--password {}",
    "the password is {}",
    "with passphrase {}",
    "{lower:5:8}://{lower:4:7}:{}@{lower:2:8}.example.com",
)

# Hard negatives: values that look unusual but are not secrets.
NEGATIVE_FORMATS = (
    "{digit:1:19}",
    "{digit:1:3}.{digit:1:3}.{digit:1:3}.{digit:1:3}",
    "+{digit:1:2} ({digit:3:3}) {digit:3:3}-{digit:4:4}",
    "{digit:4:4}-{digit:2:2}-{digit:2:2}T{digit:2:2}:{digit:2:2}",
    "v{digit:1:2}.{digit:1:2}.{digit:1:2}",
    "{lower:3:10}.{digit:2:2}@{lower:4:6}{digit:1:1}.example.com",
    "https://{lower:3:9}.example.org/{lower:2:9}/{digit:2:6}?{lower:2:6}={lower:3:8}",
    "{hex:8:8}-{hex:4:4}-{hex:4:4}-{hex:4:4}-{hex:12:12}",
    "#{hex:6:6}",
    "{hex:7:8}",
    "{lower:2:8}{digit:1:3}",
    "{lower:3:7}{upper:1:1}{lower:3:9}{upper:1:1}{lower:3:9}",
    "{upper:3:9}_{upper:3:9}",
    "{lower:12:40}",
    "{upper:12:40}",
    "{upper:1:1}{lower:12:40}",
    "/{lower:3:5}/{lower:3:8}/{lower:3:9}.{lower:2:4}",
)
PLAIN_CONTEXTS = (
    "{}",
    "{}",
    "{}",
    "({})",
    '{lower:2:8} = "{}"',
    "{lower:2:8}: {}",
    "{lower:2:8}={}",
)
BENIGN_MENTIONS = (
    "password",
    "the password is",
    "token",
    "a secret",
    "key",
    "Bearer",
    "password:",
    "token = ",
)


def generate_random_phrase(rng: random.Random) -> tuple[str, str, str]:
    """Generate a phrase to insert into prose, as a ``(prefix, secret, suffix)`` tuple.

    About half of the phrases are negative examples, which have an empty secret.
    """

    def sample_template(templates: tuple[str, ...]) -> str:
        def fill_placeholder(match: re.Match) -> str:
            return "".join(
                rng.choices(
                    ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
                )
            )

        return re.sub(r"\{(\w+):(\d+):(\d+)\}", fill_placeholder, rng.choice(templates))

    random_value = rng.random()
    if random_value < 0.1:
        return sample_template(BENIGN_MENTIONS), "", ""
    if random_value < 0.5:
        return (
            sample_template(PLAIN_CONTEXTS).replace(
                "{}", sample_template(NEGATIVE_FORMATS)
            ),
            "",
            "",
        )
    prefix, suffix = sample_template(
        PLAIN_CONTEXTS if random_value < 0.7 else SECRET_CONTEXTS
    ).split("{}")
    return (
        prefix,
        sample_template(KEY_FORMATS if random_value < 0.83 else PASSWORD_FORMATS),
        suffix,
    )
