"""Regular expressions of the tweet text pipeline, written for Java's engine.

Spark evaluates these with ``java.util.regex`` inside the JVM, so no text
leaves the executors' JVM for cleaning or tokenizing.  Two things differ
from the usual Python spelling of such patterns:

* Java's ``\\w``, ``\\d`` and ``\\s`` are ASCII-only, so the Unicode classes
  are spelled out below (``WORD``, ``DIGIT``, ``SPACE``).
* Java recurses once per iteration of a repeated group, which overflows the
  stack on long input.  Repeats are written as character classes or
  bounded repeats wherever that leaves the matches unchanged.
"""

# Unicode character classes (Python's str semantics), as bracket bodies.
SPACE_BODY = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
WORD_BODY = r"\p{L}\p{N}_"
LETTER_BODY = r"\p{L}\p{Nl}\p{No}"

SPACE = f"[{SPACE_BODY}]"
NOT_SPACE = f"[^{SPACE_BODY}]"
WORD = f"[{WORD_BODY}]"
DIGIT = r"\p{Nd}"

# Leading and trailing whitespace, for trimming lines the way str.strip does.
EDGE_SPACE = f"^{SPACE}+|{SPACE}+$"

# Link-like runs deleted by cleaning: an optional http(s):// scheme, link
# characters, a dot, 2 to 6 letters, then link characters or '&'.  The
# look-behind only skips start positions inside a run of link characters,
# where no match can begin unless one begins at the run's start.
_LINK_CHARS = r"a-zA-Z0-9./?:@\-_=#"
LINK = (
    f"(?<![{_LINK_CHARS}])"
    r"(?:(?:http|https)://)?"
    f"[{_LINK_CHARS}]+"
    r"\.[a-zA-Z]{2,6}"
    f"[{_LINK_CHARS}&]*"
)

# ASCII digits deleted by cleaning.
ASCII_DIGITS = r"[0-9]+"

# One HTML character entity, or the text between entities.
ENTITY_PIECE = f"&[^&;{SPACE_BODY}]+;|&|[^&]+"
ENTITY = f"^&[^&;{SPACE_BODY}]+;$"

# A run of four or more of one character that is not an ASCII letter or
# digit; replaced by three copies before tokenizing.
SYMBOL_RUN = r"([^a-zA-Z0-9])\1{3,}"

# Optional length reduction: any character but newline repeated three or
# more times becomes three copies.  (?d) limits '.' to "not newline".
CHARACTER_RUN = r"(?d)(.)\1{2,}"

# Optional handle removal: '@' and the 1 to 20 name characters after it, unless
# a name character or one of !@#$%&* stands before or another '@' behind.
_NAME_BODY = "A-Za-z0-9_"
HANDLE = f"(?<![{_NAME_BODY}!@#$%&*])@[{_NAME_BODY}]{{1,20}}+(?!@)"

# Stands for a '<' that no '>' closes, so that the tag class is not tried there.
# The private-use character counts as '<' in every other class.
OPEN_MARK = "\uE000"
UP_TO_CLOSE = f"[^>{SPACE_BODY}]+>?|[>{SPACE_BODY}]+"

# Emoticons: optional hat, eyes, optional nose, mouth; the same mirrored;
# or a heart.
_MOUTH = r"[)\](\[dDpP/:}{@|\\]"
_EYES = r"[:;=8]"
_NOSE = r"[\-o*']?"
EMOTICON_BODY = (
    f"[<{OPEN_MARK}>]?{_EYES}{_NOSE}{_MOUTH}"
    f"|{_MOUTH}{_NOSE}{_EYES}[<{OPEN_MARK}>]?"
    f"|[<{OPEN_MARK}]3"
)
EMOTICON_ANYWHERE = f"(?iu)(?:{EMOTICON_BODY})"
EMOTICON_WHOLE = f"(?iu)^(?:{EMOTICON_BODY})$"

# Token classes, tried in this order at each position; the first class that
# matches wins.  Repeats are possessive ("++", "*+") wherever what follows cannot
# use a character given back: the engine then loops over them, whereas other
# repeated groups nest one call per pass and overflow the stack on long texts.


def _first_try(run_character: str) -> str:
    """Skip a class inside a long run of its characters.

    A class that needs something at the end of a run fails at every token of
    the run if it fails at one.  Trying only the first 64 positions keeps the
    time linear.  Parts of a text with a long run that does hold a match are
    told apart by ``LONG_RUN_WITH_MATCH`` and read with ``TOKEN_ANYWHERE``.
    """
    return f"(?<!{run_character}{{64}})"


# A link is a start and then body parts: single characters and bracketed parts
# (which may hold one bracketed part).  Quotes and sentence marks are only taken
# along when a closing part follows them, so a link never ends on one.
_HOST_CHARACTER = r"[a-z0-9.\-]"
_SUFFIX = r"\.[a-z]{2,13}+"
_BRACKETS = rf"()<{OPEN_MARK}>{{}}\[\]"
_MARKS = "`!;:'\".,?«»“”‘’"
_IN_PARENS = f"[^{SPACE_BODY}()]"
_BRACKETED = (
    f"\\((?:{_IN_PARENS}*+\\({_IN_PARENS}++\\){_IN_PARENS}*+|{NOT_SPACE}[^{SPACE_BODY})]*+)\\)"
)
_LINK_START = f"https?:(?:/{{1,3}}|[a-z0-9%])|{_first_try(_HOST_CHARACTER)}{_HOST_CHARACTER}+{_SUFFIX}/"
_LINK_PART = f"(?:[^{SPACE_BODY}{_BRACKETS}]|{_BRACKETED})"
_CLOSING_PART = f"(?:[{_MARKS}]*+(?:[^{SPACE_BODY}{_BRACKETS}{_MARKS}]|{_BRACKETED}))"
URL = f"(?:{_LINK_START}){_LINK_PART}{_CLOSING_PART}++"

# A domain is a chain of labels that ends with its last label fit for a suffix.
_DOMAIN_SUFFIX = f"{_SUFFIX}(?![{WORD_BODY}@])"
_INNER_LABEL = f"(?:(?!{_DOMAIN_SUFFIX})[.\\-][a-z0-9]++)"
_CHAIN_CHARACTER = f"(?:(?![.\\-]{{2}}){_HOST_CHARACTER})"
BARE_DOMAIN = (
    f"(?<!@){_first_try(_CHAIN_CHARACTER)}[a-z0-9]++"
    f"(?:{_INNER_LABEL}*+{_DOMAIN_SUFFIX})++(?:/(?!@))?+"
)

# Seven digits, before them perhaps an area code, before that perhaps a country
# digit; any number of separators between the groups.
_SEPARATORS = r"[ *\-.)]*+"
_THREE_DIGITS = f"{DIGIT}{{3}}{_SEPARATORS}"
PHONE = f"(?:\\+?[01]{_SEPARATORS})?(?:\\(?{_THREE_DIGITS})?{_THREE_DIGITS}{DIGIT}{{4}}"

MARKUP_TAG = f"<[^>{SPACE_BODY}]++>"
ARROW = f"-+>|[<{OPEN_MARK}]-+"
MENTION = f"@{WORD}+"
HASHTAG = f"#++{WORD}[{WORD_BODY}'\\-]*{WORD}"
_MAIL_CHARACTER = f"[{WORD_BODY}.+\\-]"
_MAIL_LABEL = f"[{WORD_BODY}\\-]"
EMAIL = (
    f"{_first_try(_MAIL_CHARACTER)}{_MAIL_CHARACTER}++@{_MAIL_LABEL}++\\."
    f"(?={_MAIL_LABEL}\\.?{_MAIL_LABEL}){_MAIL_LABEL}++(?:\\.{_MAIL_LABEL}++)*+"
)
LONG_WORD = f"[{LETTER_BODY}][{LETTER_BODY}'\\-_]+[{LETTER_BODY}]"
COMPOUND_NUMBER = f"[+\\-]?{DIGIT}+[,/.:\\-]{DIGIT}+[+\\-]?"
OTHER_WORD = f"{WORD}+"
ELLIPSIS = f"\\.[{SPACE_BODY}.]*\\."
ANY_OTHER = NOT_SPACE

TOKEN_CLASSES = (
    URL,
    BARE_DOMAIN,
    PHONE,
    EMOTICON_BODY,
    MARKUP_TAG,
    ARROW,
    MENTION,
    HASHTAG,
    EMAIL,
    LONG_WORD,
    COMPOUND_NUMBER,
    OTHER_WORD,
    ELLIPSIS,
    ANY_OTHER,
)

# The tokenizer: case-insensitive, Unicode-aware, classes in order.
TOKEN = "(?iu)" + "|".join(f"(?:{p})" for p in TOKEN_CLASSES)

# The same without the limit on where in a run a class is tried.
TOKEN_ANYWHERE = TOKEN
for _run in (_HOST_CHARACTER, _CHAIN_CHARACTER, _MAIL_CHARACTER):
    TOKEN_ANYWHERE = TOKEN_ANYWHERE.replace(_first_try(_run), "")

# A quick look for long runs of any kind, and for one of over 64 host or mail
# characters in which a link, domain or address may end.
LONG_RUN = "[^ ]{65}"
LONG_RUN_WITH_MATCH = (
    f"(?iu)(?<!{_HOST_CHARACTER})(?={_HOST_CHARACTER}{{65}}){_HOST_CHARACTER}*?{_SUFFIX}(?![{WORD_BODY}@])"
    f"|(?<!{_MAIL_CHARACTER}){_MAIL_CHARACTER}{{65,}}+@"
)

# White space beside a letter, which no token holds.
BETWEEN_TOKENS = f"(?<=\\p{{L}}){SPACE}+|{SPACE}+(?=\\p{{L}})"
