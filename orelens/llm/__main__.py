from orelens.llm.cli import main

main()
