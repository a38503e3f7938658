"""File-system access through Hadoop's `FileSystem`, so local and object-store paths share one path.

Only the Spark driver calls these, and only for listing, renaming and small
metadata files; table data is always read and written by Spark tasks.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote_plus

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Thin access to the Hadoop file system of one session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _checksummed(self, fs) -> bool:
        return bool(self._jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs))

    def _plain_fs(self, path: str):
        """The file system without Hadoop's local checksum side files (`.name.crc`)."""
        fs = self._fs(path)
        return fs.getRawFileSystem() if self._checksummed(fs) else fs

    def replace_file(self, src: str, dst: str) -> None:
        """Rename `src` over `dst` in one step, replacing an earlier file of that name."""
        outer = self._fs(dst)
        p_src, p_dst = self._path(src), self._path(dst)
        outer.mkdirs(p_dst.getParent())
        if self._checksummed(outer) and outer.getRawFileSystem().rename(p_src, p_dst):
            return
        ctx = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(p_dst.toUri(), self._conf)
        opts = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = self._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(p_src, p_dst, opts)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        fs = self._fs(path)
        p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def list(self, path: str) -> list[tuple[str, str, bool, int]]:
        """(name, full path, is directory, length) of a folder's children, sorted by name."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        out = [
            (s.getPath().getName(), s.getPath().toString(), bool(s.isDirectory()), int(s.getLen()))
            for s in fs.listStatus(p)
        ]
        return sorted(out)

    def list_files(self, path: str, recursive: bool = True) -> list[str]:
        """Full paths of data files under a folder (hidden and marker files skipped)."""
        out = []
        for name, full, is_dir, _ in self.list(path):
            if name.startswith(("_", ".")):
                continue
            if is_dir:
                if recursive:
                    out.extend(self.list_files(full, recursive))
            else:
                out.append(full)
        return out

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def delete(self, path: str, recursive: bool = True) -> bool:
        """Remove a path this library created earlier in the same run."""
        return bool(self._fs(path).delete(self._path(path), recursive))

    def write_text(self, path: str, text: str, overwrite: bool = True) -> None:
        out = self._plain_fs(path).create(self._path(path), overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def create_once(self, path: str, text: str) -> bool:
        """Create a file with its whole text, or return False if there is one of that name already.

        Of several callers exactly one succeeds. This rests on the store's own
        atomic step: a hard link on local disks, elsewhere a rename that refuses
        to overwrite, which HDFS and stores with real folders keep atomic.
        """
        fs, target = self._fs(path), self._path(path)
        fs.mkdirs(target.getParent())
        draft = f"{path}.{uuid.uuid4().hex}"
        self.write_text(draft, text)
        try:
            if self._checksummed(fs):
                disk = fs.getRawFileSystem()
                own, wanted = (disk.pathToFile(self._path(p)).toPath() for p in (draft, path))
                self._jvm.java.nio.file.Files.createLink(wanted, own)
            else:
                context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf)
                context.rename(self._path(draft), target, self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        finally:
            if self.exists(draft):
                self.delete(draft)
        return True

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def show_pieces(self, path: str, pieces: list[tuple[int, int]], archive: str) -> list[str]:
        """Addresses under which the pieces (start, length) of a file can be read as files of their own.

        Nothing is copied: `archive`, a folder above the file whose name ends in
        `.har`, gets the index of a Hadoop archive that lists the pieces. It can
        hold one index. The piece files end in the file's name, by which readers
        know how to decompress them.
        """
        fs = self._fs(path)
        root, source = (fs.makeQualified(self._path(p)) for p in (archive, path))
        inner = source.toUri().getPath()[len(root.toUri().getPath()) + 1:]
        names = [f"{i:06d}-{source.getName()}" for i in range(len(pieces))]
        about = quote_plus("0 420 - -")  # time, rights, owner and group
        lines = [" ".join(["%2F", "dir", about, "0", "0", *map(quote_plus, names)])]
        lines += [f"{quote_plus('/' + n)} file {inner} {start} {length} {about}" for n, (start, length) in zip(names, pieces, strict=True)]
        index = "".join(f"{line}\n" for line in lines)
        self.write_text(f"{archive}/_index", index, overwrite=False)
        self.write_text(f"{archive}/_masterindex", f"3 \n0 {2**31 - 1} 0 {len(index.encode())} \n", overwrite=False)
        store = root.toUri()
        return [f"har://{store.getScheme()}-{store.getAuthority() or 'localhost'}{store.getPath()}/{n}" for n in names]

    def concat_files(self, parts: list[str], target: str, *, head: bytes = b"", tail: bytes = b"",
                     trim_last: int = 0) -> list[tuple[int, int]]:
        """Write `head`, the bytes of every part in order, and `tail` into one new file.

        Returns where each part's bytes lie in it: start and length.

        `trim_last` bytes are dropped from the end of the last part. Bytes are
        streamed through a fixed-size buffer with Hadoop's `IOUtils`, so memory
        stays flat whatever the size of the parts.
        """
        copy = self._jvm.org.apache.commons.io.IOUtils
        fs_out = self._plain_fs(target)
        out = fs_out.create(self._path(target), True)
        pieces, at = [], len(head)
        try:
            if head:
                out.write(bytearray(head))
            for i, part in enumerate(parts):
                fs_in = self._fs(part)
                p = self._path(part)
                length = int(fs_in.getFileStatus(p).getLen())
                take = length - trim_last if i == len(parts) - 1 else length
                stream = fs_in.open(p)
                try:
                    copy.copyLarge(stream, out, 0, take)
                finally:
                    stream.close()
                pieces.append((at, take))
                at += take
            if tail:
                out.write(bytearray(tail))
        finally:
            out.close()
        return pieces
