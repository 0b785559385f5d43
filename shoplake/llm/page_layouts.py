"""Labelled pages for training: given texts set in many usual page layouts, so that each block's role is known."""

from __future__ import annotations

import random
from collections.abc import Sequence

#: Containers as "tag.class", by the role of what they hold.
ARTICLE = ("article main div.content div.post div.entry-content div.article-body div.story section.text div.main-content div.post-content "
           "div.page-body section.article div.blog-post div.body-text").split()
OTHERS = {
    "menu": "nav div.menu div.navigation div.breadcrumb div.navbar div.nav-links div.pagination div.toc".split(),
    "header": "header div.header div.masthead div.topbar div.site-header div.logo div.top".split(),
    "footer": "footer div.footer div.copyright div.site-footer div.colophon div.bottom div.legal".split(),
    "side": ("aside div.sidebar div.widget div.related div.rail div.recommended div.popular div.trending div.more-stories "
             "div.author-bio div.tag-list section.side").split(),
    "notice": "div.cookie-notice div.consent div.alert div.banner div.gdpr div.notice div.popup div.modal div.disclaimer div.message div.warning dialog".split(),
    "advert": "div.ad div.advert div.ads div.advertisement div.sponsored div.promo ins.adsbygoogle div.promotion div.ad-slot div.partner-offer".split(),
    "form": "form form.search div.newsletter div.subscribe div.login div.signup form.contact div.survey fieldset".split(),
    "comments": ("section.comments div.comments div.comment-list div.comment div.replies div.discussion div.responses div.reader-comments "
                 "ol.commentlist div.disqus-thread div.feedback section.reviews").split(),
    "share": "div.share div.social div.follow-us div.share-buttons div.meta-links".split(),
}
FILLER = ["The river rose for three days before the bridge was closed.", "Nobody in the town remembered a winter like it.",
          "Read more", "Home", "All rights reserved", "We use cookies to improve this site.", "I agree with the writer, thank you."]


class LayoutMaker:
    """Sets texts in random layouts; the same seed makes the same pages."""

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self.random, self.texts, self.labels = random.Random(seed), [*texts, *FILLER], []

    def leaf(self, tag: str, is_article: bool, words: int | None = None) -> str:
        """One block of text, a few words of it if ``words`` is given."""
        text = self.random.choice(self.texts).split()
        text = " ".join(text[:self.random.randint(1, words)] if words else text) or "text"
        self.labels.append(int(is_article))
        text = text.replace("&", "&amp;").replace("<", "&lt;")
        return f"<{tag}>{text}</{tag.split()[0]}>"

    def inside(self, container: str, *parts: str) -> str:
        tag, _, name = container.partition(".")
        key = self.random.choice(["class", "class", "id"])
        return f"<{tag} {key}='{name}'>{''.join(parts)}</{tag}>" if name else f"<{tag}>{''.join(parts)}</{tag}>"

    def other(self, role: str) -> str:
        """Something that is not the article; prose as well as short lines and links, so that its container tells it apart."""
        pick, parts = self.random, []
        for _ in range(pick.randint(1, 5)):
            if role in ("menu", "share") or role in ("side", "header", "footer") and pick.random() < 0.5:
                parts.append(f"<ul><li>{self.leaf('a href=/x', False, 4)}</li></ul>")
            elif role == "form":
                parts.append(self.leaf(pick.choice(["label", "button", "p", "legend"]), False, 8))
            else:
                parts.append(self.leaf(pick.choice(["p", "p", "div", "h3", "span"]), False, pick.choice([None, None, 6])) + "<hr>")
        return self.inside(pick.choice(OTHERS[role]), *parts)

    def article(self) -> str:
        pick, parts = self.random, []
        if pick.random() < 0.8:
            parts.append(self.leaf("h1", True, 12))
        for _ in range(pick.randint(1, 9)):
            kind = pick.random()
            if kind < 0.7:
                parts.append(self.leaf("p", True, pick.choice([None, None, None, 5])))
            elif kind < 0.8:
                parts.append(self.leaf(pick.choice(["h2", "h3"]), True, 6))
            elif kind < 0.85:
                parts.append("<ul>" + "".join(self.leaf("li", True, 12) for _ in range(3)) + "</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote>{self.leaf('p', True)}</blockquote>")
            elif kind < 0.93:
                parts.append("<table><tr>" + self.leaf("td", True, 4) + self.leaf("td", True, 4) + "</tr></table>")
            else:
                parts.append(self.other(pick.choice(["advert", "side", "share", "notice", "form"])))
        if pick.random() < 0.1:
            parts.append(self.other("comments"))
        return self.inside(pick.choice(ARTICLE), *parts)

    def page(self) -> tuple[str, list[int]]:
        """A page and the label of each of its leaf blocks: 1 for the article."""
        self.labels = []
        pick = self.random
        before = [r for r in ("notice", "header", "menu", "advert", "form", "side") if pick.random() < 0.5]
        after = [r for r in ("share", "advert", "comments", "side", "form", "notice", "footer") if pick.random() < 0.5]
        body = "".join([*map(self.other, before), self.article(), *map(self.other, after)])
        return f"<html><body>{self.inside(pick.choice(['div.page', 'div.wrapper', 'div.container']), body)}</body></html>", self.labels
