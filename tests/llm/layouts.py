"""Generate HTML pages with random layouts around a known article. All text is synthetic."""

import random


class PageBuilder(random.Random):
    """Build random HTML pages along with their expected article text.

    ``naming`` selects how sections are marked: semantic tags, descriptive class names, obfuscated
    class names, or not at all.
    """

    def sentence(self) -> str:
        words = [
            "".join(self.choices("abcdefgh", k=5)) for _ in range(self.randint(4, 16))
        ]
        return (
            " ".join(word + "," * (self.random() < 0.1) for word in words).capitalize()
            + "."
        )

    def prose(self, max_sentences: int = 5) -> str:
        return " ".join(self.sentence() for _ in range(self.randint(1, max_sentences)))

    def links(self) -> str:
        items = (
            f'<li><a href="/">{self.sentence()[:20]}</a>'
            for _ in range(self.randint(3, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    def part(self, tag: str, class_name: str, *content: str) -> str:
        tag = tag if self.naming == "tags" else "div"
        class_names = {
            "tags": class_name,
            "classes": class_name,
            "noise": class_name[::-1] + "x",
        }
        attribute = (
            f' class="{class_names[self.naming]}"' if self.naming in class_names else ""
        )
        return f"<{tag}{attribute}>{''.join(content)}</{tag}>"

    def maybe(self, markup: str) -> str:
        return markup * (self.random() < 0.6)

    def article(self) -> tuple[str, list[str]]:
        templates = [
            "<p>{}</p>",
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<blockquote>{}</blockquote>",
        ]
        templates = templates[:1] * 2 + self.choices(
            templates, [8, 1, 1, 1], k=self.randint(0, 14)
        )
        blocks = [
            self.prose(5 if template.startswith("<p>") else 1) for template in templates
        ]
        markup = [template.format(block) for template, block in zip(templates, blocks)]
        markup.insert(1, self.maybe(self.part("aside", "advert", self.sentence())))
        return "".join(markup), blocks

    def comments(self) -> str:
        byline = self.maybe(self.part("div", "author", "Ann"))
        comment_divs = (
            self.part("div", "comment", byline, f"<p>{self.prose(3)}</p>")
            for _ in range(12)
        )
        return self.part(
            "section", "comments", *list(comment_divs)[: self.randint(2, 12)]
        )

    def page(self, naming: str) -> tuple[str, list[str]]:
        self.naming = naming
        title, (body, blocks) = self.sentence(), self.article()
        body = self.choice([body, self.part("div", "entry", body)])
        nested_comments, sibling_comments = self.sample(
            [self.maybe(self.comments()), ""], 2
        )
        main_sections = [
            self.part("article", "story", f"<h1>{title}</h1>", body, nested_comments)
            + sibling_comments,
            self.maybe(
                self.part("aside", "sidebar", f"<p>{self.prose(2)}</p>", self.links())
            ),
        ]
        self.shuffle(main_sections)
        sections = [
            self.maybe(
                self.part("div", "notice", f"<p>{self.prose(2)}</p><button>OK</button>")
            ),
            self.part(
                "header",
                "masthead",
                "The Daily",
                self.part("nav", "menu", self.links()),
            ),
            self.choice(["{}{}", "<table><tr><td>{}<td>{}</table>"]).format(
                *main_sections
            ),
            self.part(
                "footer", "footer", f"<p>{self.prose(2)}</p>", self.maybe(self.links())
            ),
        ]
        return self.choice(["".join(sections), self.part("div", "page", *sections)]), [
            title,
            *blocks,
        ]
