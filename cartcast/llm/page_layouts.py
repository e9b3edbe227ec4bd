"""Synthetic page generation, to build labelled training data from few or no labelled pages.

Pages that wrap their content in ``<article>`` can be labelled automatically, but a model trained
only on those would overfit to that tag. Their words are therefore reused in random layouts with
menus, adverts and comments, whose sections are marked by tags, by class names, or not at all. The
ground-truth text is known by construction.
"""

from collections.abc import Callable, Sequence
from random import Random

from cartcast.llm.block_features import CONTENT, ROLE_TAGS, ROLE_WORDS

# Fallback for pages with too few distinct words. No feature depends on what the words mean.
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()

# Boilerplate roles that may appear inside an article, and the sampling weight of each passage type.
_INSERTED_ROLES = [role for role in ROLE_WORDS if role not in (CONTENT, "header")]
_PASSAGE_WEIGHTS = {
    "prose": 12,
    "short": 2,
    "section": 2,
    "list": 1,
    "table": 1,
    "link": 1,
}


def generate_synthetic_page(words: Sequence[str], seed: str) -> tuple[str, str]:
    """Return the HTML and main text of a random page layout filled with alphanumeric ``words``."""
    generator = _PageGenerator(
        words if len(set(words)) >= len(_FILLER_WORDS) else _FILLER_WORDS, seed
    )
    return generator.page(), "\n".join(generator.main_lines)


class _PageGenerator(Random):
    def __init__(self, words: Sequence[str], seed: str) -> None:
        super().__init__(seed)
        self._words, self.main_lines = words, []
        self._marking = self.choice(["tags", "tags", "names", "names", "none"])

    def page(self) -> str:
        title = self._phrase(1, 10)
        density = self.choice([0, 0.3, 0.5, 0.5, 0.7, 0.7, 0.9])

        def sample_boilerplate(roles: str, probability: float) -> str:
            return "".join(
                self._furniture(role)
                for role in roles.split()
                if self.random() < probability
            )

        main_html = self._article(title) + sample_boilerplate(
            "sharing comments form", density / 2
        )
        if self.random() < 0.4:
            main_html = (
                sample_boilerplate("menu advert", density / 3)
                + main_html
                + sample_boilerplate("sidebar", density / 2)
            )
            main_html = self._marked(CONTENT, main_html, self.random() < 0.6, "main")
        top_html = sample_boilerplate(
            "notice header menu advert", density
        ) + sample_boilerplate("sidebar", density / 3)
        bottom_html = sample_boilerplate(
            "sidebar advert comments", density / 2
        ) + sample_boilerplate("footer", 1.5 * density)
        page_title = self.choice(
            [title, f"{title} | {self._phrase(1, 2)}", self._phrase(1, 4)]
        )
        return f"<title>{page_title}</title>{top_html}{main_html}{bottom_html}{sample_boilerplate('notice', density / 4)}"

    def _article(self, title: str) -> str:
        if self.random() < 0.06:
            paragraph = self._line("p", self._phrase(1, 5) + self.choice(["", "."]))
            return self.choice([paragraph, self._marked(CONTENT, paragraph, True)])
        heading = (
            self._line(self.choice(["h1", "h1", "h2"]), title)
            if self.random() < 0.8
            else ""
        )
        parts = [
            self._passage() for _ in range(self.choice([0, 1, 1, 2, 3, 3, 5, 5, 8, 12]))
        ]
        parts = parts or [self._line("p", self._phrase(1, 5) + self.choice(["", "."]))]
        if self._marking != "none":
            for role in self.sample(_INSERTED_ROLES, self.choice([0, 0, 1, 3])):
                parts.insert(
                    self.randint(0, len(parts)), self._furniture(role, in_article=True)
                )
        if self.random() < 0.3:
            group_size = self.choice([2, 3, 20])
            tag = self.choice(["div", "section"])
            groups = (
                "".join(parts[n : n + group_size])
                for n in range(0, len(parts), group_size)
            )
            parts = [f"<{tag}>{group}</{tag}>" for group in groups]
        elif self.random() < 0.25:
            heading = heading and self.choice(
                [heading, f"<b>{heading[4:-5]}</b><br><br>"]
            )
            parts = [
                f"{part[3:-4]}<br><br>" if part.startswith("<p>") else part
                for part in parts
            ]
        if self._marking == "tags" and heading.startswith("<h") and self.random() < 0.4:
            byline = f"<p>{self._phrase(2, 6)}</p>" * self.randint(0, 1)
            return (
                f"<article><header>{heading}{byline}</header>{''.join(parts)}</article>"
            )
        body = heading + "".join(parts)
        return (
            body
            if self.random() < 0.15
            else self._marked(CONTENT, body, self.random() < 0.85)
        )

    def _passage(self) -> str:
        match self.choices(list(_PASSAGE_WEIGHTS), list(_PASSAGE_WEIGHTS.values()))[0]:
            case "short":
                return self._line(
                    self.choice(["p", "p", "div", "pre"]), self._phrase(1, 6)
                )
            case "section":
                return (
                    self._line(f"h{self.randint(2, 4)}", self._phrase(1, 7))
                    + self._passage()
                )
            case "list":
                tag = self.choice(["ul", "ol"])
                items = self._several(self._phrase, 1, 12)
                return f"<{tag}>{''.join(self._line('li', item) for item in items)}</{tag}>"
            case "table":
                cells = (
                    self._line("td", cell) for cell in self._several(self._phrase, 1, 3)
                )
                return f"<table><tr>{''.join(cells)}</tr></table>"
            case "link":
                return self._line(
                    "p", self._phrase(2, 12), linked_words=self.randint(1, 6)
                )
        tag = self.choices(["p", "div", "blockquote", "figcaption"], [16, 2, 1, 1])[0]
        prose = self._sentences(self.choice([1, 3, 8])).removesuffix(
            self.choice(["", "", "", "."])
        )
        return self._line(tag, prose, linked_words=self.choice([0, 0, 0, 2]))

    def _line(self, tag: str, text: str, linked_words: int = 0) -> str:
        if self.random() < 0.03:
            text = text.replace(" ", self.choice([" | ", " © "]), 1)
        self.main_lines.append(text)
        words = text.split()
        link = _render_link(" ".join(words[:linked_words]))
        return f"<{tag}>{link} {' '.join(words[linked_words:])}</{tag}>"

    def _furniture(self, role: str, in_article: bool = False) -> str:
        heading = "<h{0}>{1}</h{0}>".format(self.randint(2, 4), self._phrase(1, 3))
        heading *= self.randint(0, 1)
        paragraph = self.choice(["<p>{}</p>", "{}"]).format(
            self._sentences(self.choice([1, 1, 4]))
        )
        match role:
            case "menu" | "sharing":
                content = self._links(3)
            case "header":
                site_name = self.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(
                    self._phrase(1, 3)
                )
                content = site_name + self.choice([paragraph, self._links(2)])
            case "footer":
                copyright_line = (
                    f"<p>© {self._phrase(1, 3)} · {self._phrase(1, 12)}</p>"
                )
                content = "".join(
                    self.sample(
                        [copyright_line, paragraph, self._links(3)], self.randint(1, 2)
                    )
                )
            case "sidebar":
                teasers = "".join(self._several(self._teaser))
                choices = [
                    paragraph,
                    self._links(9),
                    self._links(4) + paragraph,
                    teasers,
                ]
                content = heading + self.choice(choices)
            case "comments":
                content = heading + "".join(self._several(self._comment))
            case _:
                content = paragraph + self.choice(
                    ["", _render_link(self._phrase(1, 3))]
                )
        return self._marked(role, content, in_article or self.random() < 0.8)

    def _teaser(self) -> str:
        tag = "article" if self._marking == "tags" else "div"
        return f"<{tag}><h3>{_render_link(self._phrase(2, 8))}</h3><p>{self._sentences(1)}</p></{tag}>"

    def _comment(self) -> str:
        tag = self.choice(["div", "article"]) if self._marking == "tags" else "div"
        author = f"<div>{_render_link(self._phrase(1, 2))}</div>" * self.randint(0, 1)
        comment = f"<{tag}>{author}<p>{self._sentences(3)}</p></{tag}>"
        return self._marked("comments", comment, True) if tag == "article" else comment

    def _marked(self, role: str, content: str, is_marked: bool, *tags: str) -> str:
        generic_tag = self.choice(["div", "div", "section"])
        if self._marking == "none" or not is_marked:
            return f"<{generic_tag}>{content}</{generic_tag}>"
        tags = tags or tuple(
            tag for tag, tag_role in ROLE_TAGS.items() if tag_role == role
        )
        if self._marking == "tags" and tags:
            return "<{0}>{1}</{0}>".format(self.choice(tags), content)
        return f'<{generic_tag} class="{self.choice(ROLE_WORDS[role].split())}">{content}</{generic_tag}>'

    def _links(self, max_words: int) -> str:
        links = map(_render_link, self._several(self._phrase, 1, max_words))
        if self.random() < 0.3:
            return f"<div>{self.choice([' ', ' | ']).join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _several(self, factory: Callable[..., str], *args: int) -> list[str]:
        return [factory(*args) for _ in range(self.randint(2, 6))]

    def _sentences(self, max_sentences: int) -> str:
        return " ".join(
            f"{self._phrase(2, 20)}." for _ in range(self.randint(1, max_sentences))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(self.choices(self._words, k=self.randint(min_words, max_words)))


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>'
